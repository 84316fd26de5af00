"""Corpus preparation for language-model training: filtering, deduplication, mixing, search and output.

Nothing else in the library depends on this package. ``jobs`` applies each operator to the tables in a data directory.
"""
