"""Column expressions for parsing, cleaning and naming."""
