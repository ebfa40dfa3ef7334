"""Built-in data quality checks, constraints and audits for point-of-sale data."""
