"""Undirected graph algorithms built from joins and aggregations that avoid skew on hub nodes."""
