"""Queries and jobs over a data folder: each takes (spark, data_dir)."""
