"""Column expressions: epoch times, UTC calendar parts, rounding and checked decimal casts."""
