"""Domain-agnostic DataFrame operators that stay distributed on skewed data."""
