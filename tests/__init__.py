"""Tests for the seekframe library."""
