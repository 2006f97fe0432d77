"""Claims data sources: Parquet tables, CSV exports and files delivered by many small senders."""
