"""Building, searching, appending to and exporting the store."""
