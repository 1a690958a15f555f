"""Reading input tables and files, and committing outputs."""
