"""Column expressions for string parsing, business codes and the score formula."""
