"""Column expressions: parsing, dates, money, labels and deterministic random values."""
