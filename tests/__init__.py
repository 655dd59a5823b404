"""Tests for the genestrata library."""
