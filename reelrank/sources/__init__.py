"""I/O for tables, delimited files, JSON records, message topics and shared scratch space."""
