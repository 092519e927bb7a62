"""Tests that streaming jobs reach the same final state regardless of micro-batch boundaries, restarts and replays."""

import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from seekframe import Database
from seekframe.jobs.registry import all_jobs
from seekframe.streaming.feeds import file_stream, start_stream
from seekframe.streaming.sinks import append_sink, with_maintenance
from tests.expectations import check_result
from tests.support import ID_AND_VECTOR, values

STREAMED_TABLES = {
    "stream_append": "passage_changes",
    "stream_ingest_uploads": "upload_lines",
    "stream_upsert": "passage_changes",
    "stream_delete_ids": "passage_edits",
    "stream_fts_index": "passages",
    "stream_vector_index": "passage_changes",
    "stream_search_queries": "query_log",
    "stream_standing_searches": "passages",
}


def drop_last_checkpoint_commit(checkpoint_dir: Path):
    """Simulate a crash after the sink commits a micro-batch but before Spark records it in the checkpoint."""
    last_batch_id = max(
        int(path.name) for path in (checkpoint_dir / "commits").glob("[0-9]*")
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (checkpoint_dir / "commits" / name).unlink(missing_ok=True)


def run_in_pieces(spark, source_dir: str, folder: Path, name: str):
    job = all_jobs()[name]
    stream_source = f"{STREAMED_TABLES[name]}.parquet"
    database_dir = folder / "database"
    for path in Path(source_dir).iterdir():
        if path.name != stream_source:
            (folder / path.name).symlink_to(path)
    (folder / stream_source).mkdir()
    rows = pq.read_table(Path(source_dir) / stream_source)
    shuffled_indices = random.Random(4).sample(range(len(rows)), len(rows))
    for batch_no in range(3):
        if batch_no == 2:
            drop_last_checkpoint_commit(
                database_dir / "checkpoints" / STREAMED_TABLES[name]
            )
        pq.write_table(
            rows.take(shuffled_indices[batch_no::3]),
            folder / stream_source / f"piece-{batch_no}.parquet",
        )
        result_df = job.run(spark, str(folder), str(database_dir))
    check_result(name, result_df, source_dir)
    return Database(spark, str(database_dir))


@pytest.fixture(scope="module")
def runs(spark, awkward_dir, tmp_path_factory):
    with ThreadPoolExecutor(4) as pool:
        folders = {name: tmp_path_factory.mktemp(name) for name in STREAMED_TABLES}
        yield {
            name: pool.submit(run_in_pieces, spark, awkward_dir, folder, name)
            for name, folder in folders.items()
        }


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_result_is_unaffected_by_batching_restarts_and_replays(runs, name):
    runs[name].result()


def test_rejected_records_are_quarantined_once_with_reason(runs, awkward_dir):
    changes = pq.read_table(Path(awkward_dir) / "passage_changes.parquet")
    rejected_df = (
        runs["stream_append"].result().open_table("rejected_passage_changes").read()
    )
    reason_counts = dict(values(rejected_df.groupBy("reason").count()))
    assert set(reason_counts) == {
        "id is null",
        "vector does not have 128 elements",
        "title_vector does not have 8 elements",
    }
    assert reason_counts["id is null"] == changes["id"].null_count


def test_running_stream_ingests_and_compacts_new_files(spark, database, tmp_path):
    table = database.create_table("t", ID_AND_VECTOR)
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    stream_df = file_stream(spark, str(landing_dir), ID_AND_VECTOR, files_per_batch=1)
    sink = with_maintenance(append_sink(table, once_per=["id"]), table, every=2)
    query = start_stream(
        stream_df, sink, str(tmp_path / "checkpoint"), "100 milliseconds"
    )
    try:
        for row_count in (2, 5):
            batch_df = spark.range(row_count, numPartitions=1).selectExpr(
                "string(id) AS id"
            )
            batch_df.write.mode("append").parquet(str(landing_dir))
            query.processAllAvailable()
            assert table.count_rows() == row_count
    finally:
        query.stop()
    assert table.footprint().data_files == 1
