"""Readers for the bank's extracts and storage for output tables."""
