"""Reporting queries for analysts and the dashboard."""
