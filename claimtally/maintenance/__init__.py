"""Incrementally apply corrections to stored visits and their summaries, without reloading the export."""
