"""I/O for raw files, medallion layers, change logs and shared directories."""
