"""Monthly product panels and their data quality checks."""
