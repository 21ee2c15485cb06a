"""Structured Streaming jobs.

Each builder returns a `StreamJob` to pass to `runner.run_until_caught_up` or `runner.start`.
"""
