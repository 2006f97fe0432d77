"""Patient cost concentration and cohort selection for care management."""
