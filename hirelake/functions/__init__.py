"""Column expressions shared by the operators: parsing, text and categories."""
