"""Readers and writers: Parquet tables, text lines, key/value text, SequenceFile, JDBC."""
