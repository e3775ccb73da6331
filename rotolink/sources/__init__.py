"""Readers for the landed tables: Parquet tables, CSV feed folders, nested JSON payloads."""
