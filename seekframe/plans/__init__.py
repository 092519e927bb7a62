"""End-to-end search and load plans composed from operators."""
