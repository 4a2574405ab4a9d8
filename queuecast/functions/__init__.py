"""Column expressions: calendar parts, text cleaning and error metrics."""
