"""Readers for the raw inputs: Parquet tables, NDJSON dose files, CSV files and workbooks."""
