"""Column expressions for cleaning, matching and parsing text."""
