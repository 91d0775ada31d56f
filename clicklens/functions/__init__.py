"""Column expressions: predicates over click rows and text parsing helpers."""
