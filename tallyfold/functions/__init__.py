"""Column expressions and small executor-side NumPy kernels."""
