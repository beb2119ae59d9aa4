"""Readers that load the booking service's tables from Parquet or a database with explicit schemas."""
