"""Readers and writers for CSV datasets, raw deliveries, Parquet tables and shared scratch space."""
