"""Column expressions, and the NumPy helpers that tasks apply to Arrow batches."""
