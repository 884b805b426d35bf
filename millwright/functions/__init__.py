"""Column expressions and sequence helpers shared by the operators."""
