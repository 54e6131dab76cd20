"""Column expressions for cleaning raw values, validating JSON and formatting labels."""
