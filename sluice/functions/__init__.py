"""Column expressions shared by the jobs: time arithmetic, exact rounding, JSON typing."""
