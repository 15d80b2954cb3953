"""Declared schemas, extract readers, payload parsers and the table store."""
