"""Data quality checks. Files do not enforce database constraints, so violations are measured here."""
