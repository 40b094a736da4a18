"""Column expressions: casts, calendar attributes, court routing, stock rules."""
