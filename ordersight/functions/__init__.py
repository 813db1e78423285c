"""Column-expression helpers and fixed domain values."""
