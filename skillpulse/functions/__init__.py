"""Column-expression helpers: text matching, JSON element access and formatting."""
