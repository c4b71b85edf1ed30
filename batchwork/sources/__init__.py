"""Readers for raw text, JSON and CSV inputs and for Parquet tables."""
