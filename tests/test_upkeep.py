"""Tests for table maintenance: compaction, version expiration and the combined optimize operation."""

import shutil
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from seekframe import Database, IndexSpec, MergeRules
from seekframe.errors import NotFoundError
from seekframe.operators.postings import FieldStatistics, build_posting_blocks, unpack
from seekframe.sources.upkeep import CompactionReport, PruneReport
from tests.support import ID_AND_VECTOR, as_multiset, sequential_rows, values

ZERO_RETENTION = timedelta(0)


@pytest.fixture
def table(database):
    table = database.create_table("t", ID_AND_VECTOR)
    table.add(sequential_rows(8))
    table.merge(sequential_rows(8, start=4), MergeRules(["id"]))
    table.delete("id = '5'")
    return table


def table_contents(table):
    return sorted(values(table.read()))


def test_compaction_produces_one_file_and_preserves_rows(table):
    before = table_contents(table)
    file_count = table.footprint().data_files
    assert table.compact() == CompactionReport(
        files_added=1, files_removed=file_count, segments_added=1, segments_removed=3
    )
    assert table_contents(table) == before
    assert len(table.read().inputFiles()) == 1
    assert table.compact() == CompactionReport()


def incompressible_rows(spark, start, stop, files=1):
    """Return rows with incompressible ids, split into `files` partitions of consecutive row ids."""
    return spark.range(start, stop, numPartitions=files).selectExpr(
        "id AS row_id", "sha2(string(id), 256) AS id"
    )


def stored_files(table, subdir):
    return set(Path(table.store.path(subdir)).rglob("*.parquet"))


def test_compaction_skips_large_unmodified_segments(table):
    table.add(sequential_rows(4, start=100))
    before = table_contents(table)
    unmodified_segment = table.store.snapshot().segments[-1]
    table.compact(target_file_bytes=100)
    snapshot = table.store.snapshot()
    assert unmodified_segment in snapshot.segments
    assert table_contents(table) == before
    assert table.store.records(snapshot, snapshot.segments).count() == len(before)
    table.delete("id IN ('0', '100')")
    assert table.count_rows() == len(before) - 2


def test_uneven_segments_within_target_size_compact_to_one_file(spark, database):
    table = database.create_table("uneven", ID_AND_VECTOR)
    table.add(incompressible_rows(spark, 0, 1100))
    table.add(incompressible_rows(spark, 1100, 1200))
    target_bytes = table.store.snapshot().segments[0].bytes * 16 // 11
    assert table.compact(target_bytes) == CompactionReport(1, 2, 1, 2)
    assert table.compact(target_bytes) == CompactionReport()


def test_optimize_after_delete_rewrites_and_removes_only_affected_files(
    spark, database
):
    table = database.create_table("large", ID_AND_VECTOR)
    table.add(incompressible_rows(spark, 0, 800, files=8))
    original_files = stored_files(table, "data")
    table.create_index(IndexSpec.scalar("id"))
    for predicate, remaining_rows, unchanged_files in (
        ("row_id = 7", 799, 7),
        ("row_id = 8", 798, 7),
        ("row_id >= 650", 648, 5),
    ):
        table.delete(predicate)
        table.optimize(ZERO_RETENTION, target_file_bytes=100)
        assert len(original_files & stored_files(table, "data")) == unchanged_files
        assert (
            table.count_rows()
            == table.indexes["id_idx"].stored().count()
            == remaining_rows
        )
        assert table.compact(target_file_bytes=100) == CompactionReport()
    assert table.store.snapshot().retired == []


def test_refresh_after_small_changes_does_not_rewrite_index_files(spark, database):
    table = database.create_table("large", ID_AND_VECTOR)
    table.add(incompressible_rows(spark, 0, 2000))
    table.create_index(IndexSpec.text("id"))
    original_files = stored_files(table, "indexes")

    def assert_index_matches_full_rebuild():
        index = table.indexes["id_idx"]
        rebuilt_df = build_posting_blocks(table.read(), ["id"], "simple")
        assert index.is_current and index.totals() == FieldStatistics([1999], [2000])
        assert as_multiset(unpack(index.stored(), True).collect()) == as_multiset(
            unpack(rebuilt_df, True).collect()
        )

    table.delete("row_id = 5")
    table.indexes.refresh()
    table.update({"id": "two words"}, "row_id = 6")
    table.indexes.refresh()
    table.prune(ZERO_RETENTION)
    assert original_files < stored_files(table, "indexes")
    assert_index_matches_full_rebuild()

    table.optimize(ZERO_RETENTION)
    assert 1 <= len(original_files - stored_files(table, "indexes")) <= 3
    assert table.indexes["id_idx"].record.erased is None
    assert_index_matches_full_rebuild()


def test_optimize_merges_small_index_parts_and_skips_large_part(spark, database):
    table = database.create_table("large", ID_AND_VECTOR)
    table.add(spark.range(5000).selectExpr("string(id) AS id"))
    (large_part,) = table.create_index(IndexSpec.text("id")).record.parts
    for _ in range(2):
        table.add([{"id": "new"}])
        table.indexes.refresh()
    table.optimize(ZERO_RETENTION)
    index = table.indexes["id_idx"]
    assert large_part in index.record.parts and len(index.record.parts) == 2
    assert index.totals().documents == [5002]
    assert table.search().text("new").to_df().count() == 2


def test_prune_respects_retention_period(table):
    before = table_contents(table)
    table.compact()
    assert table.prune() == PruneReport()
    assert table.read(2).count() == 8

    bytes_before = table.footprint().stored_bytes
    report = table.prune(ZERO_RETENTION)
    assert (report.versions_removed, report.left_behind) == (4, {})
    assert report.bytes_removed == pytest.approx(
        bytes_before - table.footprint().stored_bytes, abs=100
    )
    assert table_contents(table) == before
    with pytest.raises(NotFoundError):
        table.read(2)


def test_prune_removes_orphan_files_only_with_delete_unverified(spark, table):
    with pytest.raises(PySparkException):
        table.add(
            spark.range(3, numPartitions=1).selectExpr("string(nullif(id, 2)) AS id")
        )
    data_dir = Path(table.store.path("data"))
    table.prune(ZERO_RETENTION)
    assert len(list(data_dir.iterdir())) == 4
    table.prune(ZERO_RETENTION, delete_unverified=True)
    assert len(list(data_dir.iterdir())) == 3
    assert table.count_rows() == 11


def test_prune_reports_but_keeps_files_not_written_by_this_process(
    spark, database, table, tmp_path
):
    copied_table = Database(
        spark, str(shutil.copytree(database.folder, tmp_path / "copy"))
    ).open_table("t")
    copied_table.compact()
    report = copied_table.prune(ZERO_RETENTION, delete_unverified=True)
    assert (report.versions_removed, report.bytes_removed, len(report.left_behind)) == (
        4,
        0,
        3 + 4,
    )
    assert all(Path(path).exists() for path in report.left_behind)
    assert copied_table.footprint().kept_versions == 1
    assert table_contents(copied_table) == table_contents(table)


def test_prune_preserves_batches_written_in_one_pass(spark, database):
    table = database.create_table("t", ID_AND_VECTOR)
    table.add_in_batches(
        spark.range(6).selectExpr("string(id) AS id", "id % 3 AS call"), "call", "feed"
    )
    table.prune(ZERO_RETENTION, delete_unverified=True)
    assert table.count_rows() == 6


def test_optimize_resumes_after_failure(table, monkeypatch):
    table.create_index(IndexSpec.text("id"))
    table.update({"id": "renamed"}, "id = '1'")
    before = table_contents(table)

    def fail_refresh(consolidate):
        raise OSError("stopped")

    def search_ids(text):
        return values(table.search().text(text).to_df(), "id")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(table.indexes, "refresh", fail_refresh)
        table.optimize(ZERO_RETENTION)
    assert search_ids("1 renamed") == ["renamed"]

    report = table.optimize(ZERO_RETENTION)
    assert (report.compaction, report.refreshed_indexes) == (
        CompactionReport(),
        ["id_idx"],
    )
    assert search_ids("1 renamed") == ["renamed"]
    assert table_contents(table) == before
    assert table.footprint().kept_versions == 1
    assert table.optimize(ZERO_RETENTION).refreshed_indexes == []
