"""Rank the companies most likely to be acquired next year, using Apache Spark."""

__version__ = "0.1.0"
