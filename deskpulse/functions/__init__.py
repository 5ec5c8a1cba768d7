"""Column expressions: rounding, calendar labels, keys and business rules."""
