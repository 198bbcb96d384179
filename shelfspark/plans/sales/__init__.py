"""Scanner data: the sales fact table, data quality checks and descriptive statistics."""
