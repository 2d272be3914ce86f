"""Column-expression building blocks (no DataFrames, no actions)."""
