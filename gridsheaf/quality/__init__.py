"""Data quality checks for file integrity, value validity, series completeness and timeliness."""
