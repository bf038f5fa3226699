"""Column-expression building blocks: parsing, money rules and similarity."""
