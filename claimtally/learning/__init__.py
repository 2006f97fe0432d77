"""Cost and utilization models. Duplicate rows are counted once."""
