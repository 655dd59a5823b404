"""Process expression matrices of public experiments, from search results to co-expression."""
