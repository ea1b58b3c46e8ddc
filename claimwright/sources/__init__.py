"""I/O for input tables, source files and the output workspace."""
