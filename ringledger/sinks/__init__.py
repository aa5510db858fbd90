"""Output sinks: Parquet tables, a relational table and CSV workbooks."""
