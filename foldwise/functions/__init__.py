"""Column expressions and conversions between Arrow batches and NumPy arrays."""
