"""Log ingestion and data quality checks."""
