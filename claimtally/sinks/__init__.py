"""Output sinks: dashboard CSV files, and Parquet tables with overwrite, upsert or append semantics."""
