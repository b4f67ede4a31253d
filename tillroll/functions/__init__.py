"""Column expressions: calendar labels, money arithmetic and keyed random draws."""
