"""Operators for preparing text corpora: deduplication, filtering, tokenisation and search.

Each module holds one operator on DataFrames and, at its end, the job that applies it to the
tables in a folder. Nothing outside this package imports it.
"""
