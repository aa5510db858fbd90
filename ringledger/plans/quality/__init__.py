"""Data quality checks for the logs, lookup tables and stored report."""
