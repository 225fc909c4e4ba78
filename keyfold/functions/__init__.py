"""Column expressions based on Spark's built-in functions: safe casts, strict JSON parsing and raw ids."""
