"""Readers and writers: Parquet facts, XML dumps, CSV dimensions, JSON bindings."""
