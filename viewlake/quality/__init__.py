"""Data quality checks for raw files, snapshot history and stored tables."""
