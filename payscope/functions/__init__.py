"""Column-expression helpers (JVM side) and small distribution functions."""
