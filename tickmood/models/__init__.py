"""Transformation layers from the landing tables to the marts, defined as lazy DataFrames."""
