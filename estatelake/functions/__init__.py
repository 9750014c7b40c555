"""Column functions: text, price, date, geography, markup and JSON helpers."""
