"""Column expressions for text, numbers, dates, delimited lines and measures."""
