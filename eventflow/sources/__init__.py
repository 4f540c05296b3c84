"""Readers and writers: tick, broker and line tables, text and JSON-lines files."""
