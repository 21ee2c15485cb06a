"""Tillhouse: e-commerce lakehouse jobs for Apache Spark."""

__version__ = "0.1.0"
