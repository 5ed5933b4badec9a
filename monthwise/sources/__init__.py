"""Readers that turn stored raw inputs into typed DataFrames."""
