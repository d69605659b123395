"""Data quality checks and maintenance jobs that prepare data for release."""
