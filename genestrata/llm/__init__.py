"""Text corpus preparation for language model training: cleaning, deduplication and output."""
