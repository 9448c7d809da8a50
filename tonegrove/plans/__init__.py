"""Batch jobs. Each takes a SparkSession, a data directory and, if it writes, an output directory.

Each module has a companion `*_sql.py` with DuckDB reference queries for the jobs SQL can express.
"""
