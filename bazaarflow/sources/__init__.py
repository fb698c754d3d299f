"""Readers for the marketplace tables, topics, catalog documents and archives."""
