"""Readers and writers: Parquet tables, CSV, GeoJSON and the stored ledger."""
