"""Column expressions shared by the jobs (rounding, text, geography, time)."""
