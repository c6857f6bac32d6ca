"""Data quality checks: constraint violations, missing values, dictionary gaps and stale rows."""
