"""Readers and writers: tables, topic transports, Parquet sinks."""
