"""Spam filtering for large mail collections, built on PySpark DataFrames."""

__version__ = "0.1.0"
