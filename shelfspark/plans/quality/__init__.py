"""Data quality checks that find invalid or inconsistent source data before it reaches a report."""
