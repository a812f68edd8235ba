"""Data quality checks: post-run validation, source constraints and load statistics."""
