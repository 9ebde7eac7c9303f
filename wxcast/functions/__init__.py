"""Column expressions: unit conversions, time keys, scores and geometry."""
