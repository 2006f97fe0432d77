"""Patient utilization and insurance coverage over time. Duplicate rows are counted once."""
