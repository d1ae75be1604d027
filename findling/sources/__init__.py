"""Data sources and sinks: downloads, CSV files, staged rows, tables and indexes."""
