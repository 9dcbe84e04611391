"""I/O for directories, tables, CSV files and payment messages."""
