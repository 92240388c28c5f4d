"""Readers and writers: declared schemas for the raw tables, CSV and table sinks."""
