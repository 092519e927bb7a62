"""Tables that adopt or load a directory remain correct as new files arrive."""

from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from seekframe import IndexSpec
from seekframe.errors import ChangedFileError, DuplicateKeyError
from seekframe.jobs.datasets import LONG, TEXT, fields
from tests.support import values

SCHEMA = StructType(fields(row_id=LONG, colour=TEXT))


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


@pytest.fixture
def land(landing):
    def write_file(name, row_ids):
        (landing / name).parent.mkdir(parents=True, exist_ok=True)
        colours = [["red", "blue"][row_id % 2] for row_id in row_ids]
        pq.write_table(
            pa.table({"row_id": list(row_ids), "colour": colours}), landing / name
        )

    return write_file


def row_ids(table):
    return sorted(values(table.read(), "row_id"))


def test_new_files_are_visible_only_after_adoption(database, landing, land):
    land("a.parquet", range(10))
    table = database.create_table("t", SCHEMA, adopt=str(landing))
    table.create_index(IndexSpec.scalar("colour", "Bitmap"))
    land("b [1] {50%}*.parquet", range(10, 16))
    assert (table.count_rows(), table.count_rows("colour = 'red'")) == (10, 5)

    assert [table.adopt(f"file://{landing}/").inserted for _ in range(2)] == [6, 0]
    assert (
        table.count_rows(),
        table.count_rows("colour = 'red'"),
        table.read(1).count(),
    ) == (16, 8, 10)
    assert values(table.indexes.statistics(), "indexed_rows", "unindexed_rows") == [
        (10, 6)
    ]


def test_compaction_preserves_rows_from_all_batches(database, landing, land):
    for day in range(3):
        land(f"day={day}/part.parquet", range(10 * day, 10 * day + 10))
        table = database.create_table("t", SCHEMA, exist_ok=True, adopt=str(landing))
    table.delete("row_id = 13")
    for target_file_bytes in (100, None):
        table.optimize(
            timedelta(0), delete_unverified=True, target_file_bytes=target_file_bytes
        )
        assert table.adopt(str(landing)).inserted == 0
        assert row_ids(table) == [*range(13), *range(14, 30)]
    assert len(list(landing.rglob("*.parquet"))) == 3


def test_generated_row_ids_do_not_collide_with_later_files(database, landing, land):
    land("a.parquet", range(10))
    table = database.create_table("t", SCHEMA, adopt=str(landing))
    table.add([{"colour": "green"}])
    land("b.parquet", range(10, 20))
    table.adopt(str(landing))
    land("c.parquet", [19])
    with pytest.raises(DuplicateKeyError):
        table.adopt(str(landing))
    assert len(set(row_ids(table))) == 21


def test_load_is_idempotent_and_does_not_restore_deleted_rows(database, landing, land):
    table = database.create_table("t", SCHEMA)
    land("a.parquet", range(4))
    assert table.load(str(landing)).inserted == 4
    table.delete("colour = 'red'")
    table.optimize(timedelta(0), delete_unverified=True)
    land("b.parquet", [4, 5])
    assert [table.load(str(landing)).inserted for _ in range(2)] == [2, 0]
    assert row_ids(table) == [1, 3, 4, 5]


@pytest.mark.parametrize("how", ["load", "adopt"])
def test_rejects_modified_file(database, landing, land, how):
    ingest = getattr(database.create_table("t", SCHEMA), how)
    land("a.parquet", range(4))
    ingest(str(landing))
    land("a.parquet", range(40))
    with pytest.raises(ChangedFileError, match="a.parquet"):
        ingest(str(landing))
