"""Column expressions: exact arithmetic, retail formulas, strict parsing and formatting."""
