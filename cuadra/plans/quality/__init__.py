"""Data quality: constraint definitions, validation checks and validated table loads."""
