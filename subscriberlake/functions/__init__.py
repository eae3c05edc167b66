"""Column expressions and small scalar helpers used by the operators."""
