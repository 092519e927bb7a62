"""Fetches, refinement and merges skip most of a large table's data without missing any rows."""

from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from seekframe import Database, IndexSpec, MergeRules, vector_field
from seekframe.functions.arrays import to_list_array
from seekframe.jobs.datasets import LONG, TEXT, fields
from seekframe.operators.knn import VectorSpace
from seekframe.operators.lookup import with_columns
from seekframe.operators.quantizer import train_quantizer
from seekframe.sources import row_ranges, store
from seekframe.sources.row_ranges import FileRowIdStats, plan_reads
from seekframe.sources.upkeep import CompactionReport
from tests.support import bytes_read, values

ROWS, WIDTH = 280_000, 64
KEYED = StructType(fields(id=TEXT, number=LONG))
ROW_IDS = st.integers(-(2**63), 2**63 - 1) | st.integers(0, 20_000)


@pytest.fixture(scope="module")
def vectors():
    return np.random.default_rng(0).normal(size=(ROWS, WIDTH)).astype(np.float32)


@pytest.fixture(scope="module")
def source(vectors, tmp_path_factory):
    """Write four Parquet files with consecutive row ids and small row groups, simulating an external writer."""
    folder = tmp_path_factory.mktemp("source")
    rows = pa.table({"row_id": np.arange(ROWS), "v": to_list_array(vectors)})
    for part in range(4):
        part_rows = rows.slice(part * ROWS // 4, ROWS // 4)
        pq.write_table(
            part_rows,
            folder / f"{part}.parquet",
            row_group_size=500,
            use_dictionary=False,
        )
    return str(folder)


@pytest.fixture(scope="module", params=["load", "adopt"])
def large(request, spark, source, tmp_path_factory):
    database = Database(spark, str(tmp_path_factory.mktemp("database")))
    table = database.create_table("large", StructType([vector_field("v", WIDTH)]))
    getattr(table, request.param)(source)
    return table


def fetch_values(table, row_ids, column):
    return values(
        with_columns(
            row_ids, partial(table.store.rows_near, table.store.snapshot()), [column]
        )
    )


def fraction_of_bytes_read(table, action):
    """Return the bytes read by ``action`` as a fraction of a full scan of the vector column."""
    return bytes_read(table.spark, action) / bytes_read(
        table.spark, table.read().selectExpr("max(v[0])").collect
    )


@given(st.lists(st.lists(ROW_IDS, min_size=1), max_size=12), st.sets(ROW_IDS))
def test_each_requested_row_is_covered_by_exactly_one_read(files, extra_ids):
    requested_ids = extra_ids.union(*(ids[::2] for ids in files))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(row_ranges, "RANGES_PER_READ", 3)
        patch.setattr(row_ranges, "MAX_READS", 4)
        file_stats = [
            FileRowIdStats(min(ids), max(ids), 400 * len(ids)) for ids in files
        ]
        reads = plan_reads(file_stats, np.array(sorted(requested_ids), np.int64))
    assert len(reads) <= 5 and all(len(read.ranges) <= 3 for read in reads)
    for file_index, ids in enumerate(files):
        [file_read] = [read for read in reads if file_index in read.files]
        for row_id in requested_ids.intersection(ids):
            assert not file_read.ranges or any(
                low <= row_id <= high for low, high in file_read.ranges
            )


def test_fetching_scattered_rows_reads_small_fraction_of_bytes(
    spark, large, vectors, monkeypatch
):
    monkeypatch.setattr(row_ranges, "RANGES_PER_READ", 12)
    row_ids_df = spark.range(77, ROWS, ROWS // 24).toDF("row_id")
    actual = []
    assert (
        fraction_of_bytes_read(
            large, lambda: actual.extend(fetch_values(large, row_ids_df, "v"))
        )
        < 0.1
    )
    assert sorted(actual) == [
        (row_id, vectors[row_id].tolist()) for row_id in range(77, ROWS, ROWS // 24)
    ]


def test_refining_scattered_candidates_reads_few_vectors(large, vectors):
    model = train_quantizer(
        large.read().where("row_id < 1000"), VectorSpace("v", WIDTH), 16, sub_vectors=8
    )
    large.create_index(IndexSpec.from_model("v", model))
    search = large.search(vectors[54_321]).limit(3).probes(2).refine_factor(7)
    hits = []
    assert (
        fraction_of_bytes_read(
            large, lambda: hits.extend(values(search.hits(), "row_id", "_distance"))
        )
        < 0.1
    )
    assert len(hits) == 3 and (54_321, 0) in hits
    assert all(
        distance == pytest.approx(np.square(vectors[row_id] - vectors[54_321]).sum())
        for row_id, distance in hits
    )


def keyed_rows(spark, *range_args, files=1):
    """Generate rows with hashed keys, so that min/max statistics cannot prune any file."""
    return spark.range(*range_args, numPartitions=files).selectExpr(
        "sha2(string(id), 512) AS id", "id AS number"
    )


def test_fetches_reflect_updates_and_deletes(spark, database, monkeypatch):
    monkeypatch.setattr(store, "RANGED_SEGMENT_BYTES", 0)
    table = database.create_table("t", KEYED)
    table.add(keyed_rows(spark, 20_000, files=2).selectExpr("*", "number AS row_id"))
    table.update_sql({"number": "-number"}, "number % 2 = 0")
    table.delete("number = 9001")
    row_ids_df = spark.createDataFrame(
        [(4,), (5,), (9001,), (15_000,), (None,)], "row_id long"
    )
    assert sorted(fetch_values(table, row_ids_df, "number")) == [
        (4, -4),
        (5, 5),
        (15_000, -15_000),
    ]


def test_compaction_writes_sorted_disjoint_row_id_ranges(spark, database):
    table = database.create_table("t", KEYED)
    table.add(
        keyed_rows(spark, 12_000)
        .selectExpr("*", "number AS row_id")
        .repartition(24, "id")
    )
    table.delete("number % 3 = 0")
    target_file_bytes = table.store.snapshot().segments[0].bytes // 6
    table.compact(target_file_bytes)
    (segment,) = table.store.snapshot().segments
    paths = Path(table.store.location(segment)).glob("*.parquet")
    ids_per_file = sorted(pq.read_table(path)["row_id"].to_pylist() for path in paths)
    assert 4 <= len(ids_per_file) <= 5 and all(
        left[-1] < right[0] for left, right in pairwise(ids_per_file)
    )
    assert sum(ids_per_file, []) == [number for number in range(12_000) if number % 3]
    assert table.compact(target_file_bytes) == CompactionReport()


@pytest.mark.parametrize("summary", ["bloom filters", "ordered index"])
def test_small_merge_skips_data_without_matching_keys(
    spark, database, monkeypatch, summary
):
    monkeypatch.setattr(store, "RANGED_SEGMENT_BYTES", 1 << 20)
    table = database.create_table(
        "t", KEYED, keys=["id"] if summary == "bloom filters" else []
    )
    table.add(keyed_rows(spark, 100_000, files=20))
    if summary == "ordered index":
        table.create_index(IndexSpec.scalar("id"))
    segment_bytes = table.store.snapshot().segments[0].bytes
    results = []
    batch = keyed_rows(spark, 99_998, 100_006).selectExpr("id", "-number AS number")
    assert (
        bytes_read(
            spark, lambda: results.append(table.merge(batch, MergeRules(["id"])))
        )
        < 0.25 * segment_bytes
    )
    results.append(table.merge(batch, MergeRules(["id"])))
    assert [(result.updated, result.inserted) for result in results] == [(2, 6), (8, 0)]
    assert table.count_rows("number < 0") == 8
