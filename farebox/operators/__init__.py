"""Operators over trip DataFrames: loading, writes and quality checks."""
