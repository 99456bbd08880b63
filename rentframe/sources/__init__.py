"""I/O for tables, CSV exports, saved parameters and the shared working directory."""
