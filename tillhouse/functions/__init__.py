"""Column expressions shared by all jobs: money, timestamps, JSON and labels."""
