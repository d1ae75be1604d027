"""Findling: semantic search over tables of text, as PySpark jobs."""

__version__ = "0.1.0"
