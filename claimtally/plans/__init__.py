"""End-to-end pipelines that turn a CSV export into stored tables, views, report files and findings."""
