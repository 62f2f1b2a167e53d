"""Column expressions for parsing text, timestamps, JSON, CSV and HTML, and for pricing options."""
