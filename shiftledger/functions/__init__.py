"""Column expressions for time arithmetic, the shift calendar, allocation rules and text."""
