"""Column expressions shared by the jobs: fixed-width cutting, number and time parsing, formatting."""
