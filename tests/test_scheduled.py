"""Tests that the scheduled job produces the correct result regardless of input batching or where a run fails."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from seekframe import Table
from seekframe.indexes.base import Index
from seekframe.indexes.catalog import IndexCatalog
from seekframe.jobs.scheduled import scheduled_load_search
from tests.expectations import check_result


def stop(*arguments, **settings):
    raise OSError("stopped")


def test_failed_runs_recover_without_data_loss_duplicates_or_index_rebuild(
    spark, sample_dir, tmp_path, monkeypatch
):
    passages = pq.read_table(Path(sample_dir) / "passages.parquet")
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_batch_and_run(batch_no):
        pq.write_table(
            passages[500 * batch_no : 500 * batch_no + 500],
            landing_dir / f"{batch_no}.parquet",
        )
        return scheduled_load_search(
            spark, sample_dir, str(tmp_path / "database"), str(landing_dir)
        )

    write_batch_and_run(0)
    monkeypatch.setattr(Index, "build", stop)
    for batch_no, failing_step in enumerate(
        [(Table, "delete"), (IndexCatalog, "refresh")], 1
    ):
        with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
            patch.setattr(*failing_step, stop)
            write_batch_and_run(batch_no)
    check_result("scheduled_load_search", write_batch_and_run(3), sample_dir)

    reports = [
        json.loads(path.read_text())
        for path in (tmp_path / "database" / "reports").glob("run-*.json")
    ]
    assert [report["loaded_rows"] for report in reports] == [500, 500]
    assert {
        index["unindexed_rows"] for report in reports for index in report["indexes"]
    } == {0}
