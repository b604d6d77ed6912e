"""Readers and writers for the CSV feed, Parquet tables and data lake folders."""
