"""I/O for input tables, raw review files, versioned output tables and the shared working directory."""
