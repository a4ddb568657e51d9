"""Readers and extractors: captured responses, payload formats, HTML, dimensions and SQL tables."""
