"""Structured Streaming jobs over directories of incoming Parquet files.

No job drops late data: the final stored tables are the same regardless of input order or micro-batch boundaries.
"""
