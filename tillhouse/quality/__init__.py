"""Declarative data quality checks, and audits of orders and feeds."""
