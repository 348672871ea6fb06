"""Weather loads, data quality checks and the calendar."""
