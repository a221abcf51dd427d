"""Column-level functions: name cleaning, reading-time parsing and error metrics."""
