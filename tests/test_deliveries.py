"""Incremental ingestion of a flat or partitioned feed gives the same result as a single full load."""

import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from seekframe import Database
from seekframe.jobs.registry import all_jobs
from seekframe.jobs.sql_parts import IS_VALID_ROW
from seekframe.jobs.workspace import Workspace
from tests.expectations import check_result
from tests.support import connect_duckdb, values

# FEEDS maps each job to its input feed, its landing subdirectory, and SQL selecting the ids of the rows it quarantines.
REJECTED_CHANGES = f"SELECT change_id FROM passage_changes WHERE NOT ({IS_VALID_ROW})"
UNKNOWN_EDITS = """SELECT edit_id FROM passage_edits
                   WHERE coalesce(edit_kind, '') NOT IN ('set_status', 'add_views', 'delete')"""
FEEDS = {
    "append_batches": ("passage_changes", "", REJECTED_CHANGES),
    "merge_upsert": ("passage_changes", "day=1", REJECTED_CHANGES),
    "upsert_batches_optimize": ("passage_changes", "", REJECTED_CHANGES),
    "replay_edit_log": ("passage_edits", "day=1", UNKNOWN_EDITS),
    "compact_small_files": ("passages", "", None),
    "ingest_uploads_fill": ("upload_lines", "", None),
    "bitmap_lookup": ("passages", "day=1", None),
    "btree_id_lookup": ("passages", "", None),
    "fts_search": ("passages", "", None),
    "ann_search_refined": ("passages", "", None),
    "load_index_search": ("passages", "day=1", None),
    "index_statistics": ("passages", "", None),
    "bitmap_lookup_unindexed_rows": ("passages", "", None),
    "database_table_lifecycle": ("passages", "", None),
    "update_sql_expressions": ("passages", "", None),
}


def run_in_pieces(spark, source_dir: str, folder: Path, name: str):
    feed, subdir, rejected_sql = FEEDS[name]
    for path in Path(source_dir).iterdir():
        if path.stem != feed:
            (folder / path.name).symlink_to(path)
    landing_dir = folder / f"{feed}.parquet" / subdir
    database_dir = str(folder / "database")
    landing_dir.mkdir(parents=True)
    rows = pq.read_table(Path(source_dir) / f"{feed}.parquet")
    permutation = random.Random(5).sample(range(len(rows)), len(rows))
    for batch_index in range(2):
        pq.write_table(
            rows.take(permutation[batch_index::2]),
            landing_dir / f"piece {batch_index}.parquet",
        )
        result = all_jobs()[name].run(spark, str(folder), database_dir)
    check_result(name, result, source_dir)
    if rejected_sql:
        with connect_duckdb(source_dir) as db:
            expected = db.execute(rejected_sql)
            quarantine = Database(spark, database_dir).open_table(f"rejected_{feed}")
            quarantined_ids = values(quarantine.read(), expected.description[0][0])
            assert sorted(quarantined_ids) == sorted(
                key for (key,) in expected.fetchall()
            )


@pytest.fixture(scope="module")
def runs(spark, awkward_dir, tmp_path_factory):
    with ThreadPoolExecutor(8) as pool:
        folders = {name: tmp_path_factory.mktemp(name) for name in FEEDS}
        yield {
            name: pool.submit(run_in_pieces, spark, awkward_dir, folder, name)
            for name, folder in folders.items()
        }


@pytest.mark.parametrize("name", FEEDS)
def test_incremental_load_matches_full_load(runs, name):
    runs[name].result()


def test_files_remain_unprocessed_until_their_batch_succeeds(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path), str(tmp_path / "database"))

    def append_line(line_id):
        spark.sql(f"SELECT {line_id}L AS line_id").write.mode("append").parquet(
            workspace.path("attribute_lines")
        )

    def process_batch():
        with workspace.delivery("attribute_lines") as delivery:
            return delivery.batch.number, sorted(values(delivery.fresh, "line_id"))

    append_line(1)
    assert [process_batch(), process_batch()] == [(1, [1]), (1, [])]
    append_line(2)
    with pytest.raises(OSError, match="stopped"), workspace.delivery("attribute_lines"):
        raise OSError("stopped")
    append_line(3)
    assert process_batch() == (3, [2, 3])
