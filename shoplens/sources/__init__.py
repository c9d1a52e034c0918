"""Readers and writers: Parquet tables, comma-ended JSON lines, JSON arrays and the landed feed."""
