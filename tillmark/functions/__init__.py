"""Column expressions for cleaning, labels, tokenization, dates and deterministic random values."""
