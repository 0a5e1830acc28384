"""Readers and writers: landed files, published tables, JSON-lines exports and databases."""
