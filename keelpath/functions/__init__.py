"""Column expressions: geometry, time and strict text parsing."""
