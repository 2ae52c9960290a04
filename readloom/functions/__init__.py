"""Column expressions, DataFrame helpers and argument validation shared by the operators."""
