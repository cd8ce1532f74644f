"""Column expressions: grid codes, Z-order keys and strict text parsing."""
