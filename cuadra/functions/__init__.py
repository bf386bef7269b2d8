"""Reusable column expressions that complement Spark's built-in functions."""
