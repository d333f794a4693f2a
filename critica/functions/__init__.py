"""Reusable column expressions (parsing, cleaning, keyword matching, scoring)."""
