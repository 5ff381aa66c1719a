"""Readers, the CSV line parser and the sinks."""
