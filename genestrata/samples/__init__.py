"""Biological samples and their clinical attributes, parsed from line-based SOFT metadata."""
