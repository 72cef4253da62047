"""Readers: stored tables and the landing area of delivered CSV files."""
