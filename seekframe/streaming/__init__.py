"""Incremental updates of tables, indexes and search results from streaming data."""
