"""Readers: delimited files, Parquet tables, catalog scans and delivered extract lines."""
