"""Data quality checks for an export: profiling, referential integrity, duplicate rows and invalid encounters."""
