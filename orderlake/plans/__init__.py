"""Table definitions and DataFrame transformations for each layer. This package does not write tables."""
