"""Readers: landed Parquet tables, raw payloads, CSV and per-stock files."""
