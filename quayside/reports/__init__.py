"""Reports on sales, customers, queries and compute usage. Each takes DataFrames and writes no tables."""
