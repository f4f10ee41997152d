"""Column expressions shared by all jobs, implemented with built-in Spark functions only."""
