"""Column expressions: text parsing and exact cent arithmetic."""
