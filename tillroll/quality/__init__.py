"""Export and warehouse data quality checks. Parquet enforces no constraints, so each check queries for violations."""
