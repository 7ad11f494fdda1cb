"""Batch jobs that load, build, refresh and repair stored tables."""
