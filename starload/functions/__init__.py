"""Column expressions: date keys, calendar parts, ages, names and text comparison."""
