"""DataFrame-to-DataFrame operators, independent of table storage."""
