"""Queries that serve the dashboard pages."""
