"""Catalog, search and inference operators over a table of triples."""
