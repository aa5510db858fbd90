"""Readers for Parquet tables, sheet exports, the sites' CSV folders and their databases."""
