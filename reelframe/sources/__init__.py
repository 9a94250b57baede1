"""Readers and writers for the raw deliveries: Parquet tables, CSV dumps and poster bytes."""
