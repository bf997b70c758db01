"""Models for late-delivery risk prediction and review comment analysis."""
