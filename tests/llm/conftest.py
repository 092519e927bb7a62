"""Fixtures that make small corpora exercise the code paths used for large ones."""

import pytest

from seekframe.llm import blocks, parcels


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small shuffles still run as multiple tasks."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def small_blocks(monkeypatch):
    """Lower the size limits so that even a small corpus has more blocks than a single shuffle's fan-out."""
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 4096)
    monkeypatch.setattr(parcels, "FAN_OUT", 6)
    monkeypatch.setattr(parcels, "REGROUPED_BYTES", 50_000)
