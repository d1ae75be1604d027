"""Column expressions, plus Arrow and NumPy helpers for those that require Python UDFs."""
