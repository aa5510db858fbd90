"""User-facing spreadsheets and export URLs for the report."""
