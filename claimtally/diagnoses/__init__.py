"""Cost per diagnosis under several attribution methods. Duplicate rows are counted once."""
