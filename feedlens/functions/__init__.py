"""Column expressions and statistical formulas shared by the operators."""
