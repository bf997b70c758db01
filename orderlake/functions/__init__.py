"""Column functions. All use native Spark expressions, so none starts a Python worker."""
