"""Column expressions: cleaning, parsing, court zones and name folding."""
