"""Readers for raw extracts and writers for tables and exports."""
