"""Column expressions: text repair, ratios, rounding and ages."""
