"""Differential-expression studies and gene panels, from raw CSV lines to statistics."""
