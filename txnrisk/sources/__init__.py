"""Reading input tables and persisting job outputs."""
