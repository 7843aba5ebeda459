"""Read-only data quality checks and audits for source records and stored models."""
