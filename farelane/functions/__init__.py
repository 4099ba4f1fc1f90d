"""Column expressions: time parsing, money arithmetic, labels and CSV fields."""
