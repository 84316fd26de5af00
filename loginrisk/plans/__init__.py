"""End-to-end jobs. Each public job takes a SparkSession and a data directory and returns a DataFrame.

The data directory holds the input tables as ``<table>.parquet``, or as a store populated by a reload. Jobs that
write output also take ``target``, the store directory, which defaults to a scratch directory.
"""
