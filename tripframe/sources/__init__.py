"""Readers and writers: Parquet trip files, staged CSV text and report sinks."""
