"""Column expressions shared by the operators: text cleaning, tokens, records."""
