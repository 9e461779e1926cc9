"""Read-only data quality checks for landed files, statements and prices."""
