"""Readers for the stored tables and for fetched CSV files."""
