"""I/O for input tables, raw CSV files, job outputs and intermediate results."""
