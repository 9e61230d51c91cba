"""Column expressions: date and number cleaning, JSON value text and payloads."""
