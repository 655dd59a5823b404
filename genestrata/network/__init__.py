"""Build and analyze the protein interaction network, and map the studied genes onto it."""
