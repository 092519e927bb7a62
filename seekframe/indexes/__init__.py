"""Indexes: DataFrames derived from a table and laid out to minimize the data scanned by a lookup."""
