"""Column expressions for text cleaning, labels, rule patterns and deterministic sampling."""
