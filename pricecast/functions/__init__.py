"""Column expressions shared by the operators (parsing, cleaning, labels)."""
