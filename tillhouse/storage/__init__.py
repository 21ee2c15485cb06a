"""Parquet tables with idempotent writes, and the lakehouse folder layout."""
