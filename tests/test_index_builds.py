"""Building a vector index scans the vectors once and stores the same entries that a second scan would produce."""

import pytest
from pyspark.sql.types import LongType, StructField, StructType

from seekframe import IndexSpec, vector_field
from seekframe.jobs.lookups import index_list
from tests.support import clustered_vectors, rows_read, values, vector_rows

SCHEMA = StructType([StructField("row_id", LongType()), vector_field("v", 16)])
ENTRY_COLUMNS = ["row_id", "partition_id", "codes"]
INVALID_VECTORS = [None, [], [1.0] * 3, [float("nan")] * 16, [None] * 16]


def test_training_and_encoding_share_one_scan(spark, database):
    table = database.create_table("t", SCHEMA)
    table.add(vector_rows(spark, clustered_vectors(3000)))
    assert (
        3000
        <= rows_read(
            spark, lambda: table.create_index(IndexSpec.vector("v", partitions=4))
        )
        < 3500
    )


@pytest.mark.parametrize("metric, usable", [("l2", 52), ("cosine", 51)])
def test_stored_entries_match_derived_entries_with_invalid_and_duplicate_rows(
    spark, database, metric, usable
):
    rows = list(
        enumerate([*clustered_vectors(50).tolist(), [0.0] * 16, *INVALID_VECTORS])
    )
    table = database.create_table("t", SCHEMA)
    table.add(spark.createDataFrame([*rows, rows[0]], SCHEMA), on_bad_vectors="keep")
    index = table.create_index(IndexSpec.vector("v", metric, sub_vectors=2))
    stored_entries = sorted(values(index.stored(), *ENTRY_COLUMNS))
    assert stored_entries == sorted(values(index.derive(table.read()), *ENTRY_COLUMNS))
    assert len(stored_entries) == usable


def test_index_is_empty_without_valid_vectors(spark, database):
    table = database.create_table("t", SCHEMA)
    table.add(
        spark.createDataFrame(list(enumerate(INVALID_VECTORS)), SCHEMA),
        on_bad_vectors="keep",
    )
    assert table.create_index(IndexSpec.vector("v")).stored().isEmpty()


def test_index_list_scans_once_per_index_except_btree(spark, sample_dir, tmp_path):
    """Each of the two ordered indexes samples its column, writes it, and reads the zones back."""
    passage_count = spark.read.parquet(f"{sample_dir}/passages.parquet").count()
    scanned_rows = rows_read(
        spark, lambda: index_list(spark, sample_dir, str(tmp_path / "database"))
    )
    assert round(scanned_rows / passage_count) == 4 + 2 * 3
