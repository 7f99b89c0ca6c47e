"""Storage I/O for the landing zone, tables, output folders and scratch space."""
