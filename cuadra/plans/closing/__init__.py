"""Year-end close: a single entry point for all yearly jobs, and their fixed-width listings."""
