"""Batch jobs that load the data lake and the warehouse."""
