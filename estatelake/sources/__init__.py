"""Readers for raw inputs (Parquet or CSV) and catalog tables."""
