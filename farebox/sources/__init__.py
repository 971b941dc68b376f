"""Readers: Parquet trip tables, CSV in several modes, seeds, paged JSON, JDBC."""
