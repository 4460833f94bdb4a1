"""Operators: DataFrame-to-DataFrame steps over postings and stored tables."""
