"""Tests for table writes: append, overwrite, update, delete and merge."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from seekframe import Batch, MergeRules, vector_field
from seekframe.errors import CommitConflictError, DuplicateKeyError, SchemaError
from seekframe.functions.row_dictionaries import unsigned_field
from seekframe.operators.changes import deletions
from tests.support import DIMENSION, ID_AND_VECTOR, sequential_rows, values

SHORT_VECTOR_ROW = {"id": "short", "vector": [1.0] * 64}


@pytest.fixture
def table(database):
    return database.create_table("t", ID_AND_VECTOR)


@pytest.fixture
def accounts(database):
    table = database.create_table(
        "accounts", StructType.fromDDL("name string, amount int, note string")
    )
    rows = [
        ("a", 1, "x"),
        ("a", 5, "y"),
        ("b", 2, "z"),
        (None, 3, "n"),
        ("c", None, "w"),
    ]
    table.add([dict(zip(table.schema.names, row)) for row in rows])
    return table


def table_contents(table):
    return sorted(values(table.read().drop("row_id")), key=str)


def test_appends_all_supported_input_types(spark, table):
    arrow_table = pa.Table.from_pylist(sequential_rows(4))
    for data in (
        arrow_table,
        arrow_table.to_batches(max_chunksize=1),
        spark.createDataFrame(arrow_table),
        sequential_rows(4),
    ):
        assert table.add(data).inserted == 4
    table.add([{"id": ["0"], "vector": [0.0] * DIMENSION}])
    table.add([])
    assert table.count_rows() == table.read().select("row_id").distinct().count() == 17
    assert table.count_rows("id = '0'") == 5


def test_all_data_types_round_trip(database):
    types = "tinyint smallint int bigint float double boolean string binary date timestamp_ntz decimal(20,0) array<int>"
    row = [
        -128,
        255,
        2**31 - 1,
        -(2**63),
        0.5,
        0.1,
        True,
        "é",
        b"\0",
        date(1, 1, 1),
        datetime(2025, 3, 30, 2, 30),
    ]
    row += [Decimal(2**64 - 1), [1, None]]
    column_names = [f"odd. name`{i}" for i in range(len(row))]
    schema = StructType()
    for name, data_type in zip(column_names, types.split()):
        schema.add(name, StructType.fromDDL(data_type))
    table = database.create_table("typed", schema)
    table.add([dict(zip(column_names, row)), {}])
    assert [list(actual) for actual in table.search().limit(2).to_df().collect()] == [
        row,
        [None] * len(row),
    ]


def test_widens_arrow_types_unsupported_by_spark(database):
    fields = [
        unsigned_field("small", 8),
        unsigned_field("huge", 64),
        vector_field("vector", 2),
    ]
    table = database.create_table("typed", StructType(fields).add("day", "date"))
    columns = {
        "day": pa.array([date(2025, 3, 9)], pa.date64()),
        "vector": pa.array([[0.5, -2.0]], pa.list_(pa.float16(), 2)),
        "huge": pa.array([2**64 - 1], pa.uint64()),
        "small": pa.array([255], pa.uint8()),
    }
    table.add(pa.record_batch(columns))
    assert values(table.search().to_df()) == [
        (255, 2**64 - 1, [0.5, -2.0], date(2025, 3, 9))
    ]


def test_rejects_schema_mismatch(spark, table):
    unknown_column_inputs = [{"id": "1", "colour": "red"}], spark.sql(
        "SELECT '1' AS id, 1 AS ID2"
    )
    for data in (*unknown_column_inputs, [{"vector": None}], [{"id": ["1", "2"]}]):
        with pytest.raises(SchemaError):
            table.add(data)
    assert table.version == 1


@pytest.mark.parametrize(
    ("row", "message"),
    [
        (SHORT_VECTOR_ROW, "128 elements"),
        ({"id": None, "vector": None}, "may not be null"),
    ],
)
def test_invalid_row_fails_entire_write(table, row, message):
    table.add(sequential_rows(2))
    with pytest.raises(PySparkException, match=message):
        table.add([*sequential_rows(5), row], mode="overwrite")
    assert table.count_rows() == 2


def test_bad_vectors_can_be_dropped_or_filled(database):
    table = database.create_table(
        "t", StructType([*ID_AND_VECTOR, vector_field("small", 2)])
    )
    rows = [
        SHORT_VECTOR_ROW | {"small": [1.0, 2.0]},
        {"id": "null", "vector": None, "small": [float("nan"), None]},
    ]
    table.add(rows, on_bad_vectors="drop")
    assert values(table.read(), "id") == ["null"]
    table.add(rows, mode="overwrite", on_bad_vectors="fill", fill_value=0.5)
    assert values(table.read().where("id = 'short'"), "vector", "small") == [
        ([0.5] * DIMENSION, [1.0, 2.0])
    ]
    assert table.count_rows("vector IS NULL") == 1


def test_generated_row_ids_are_unique_when_explicit_ids_span_int64_range(table):
    table.add(
        [{"row_id": row_id, "id": "given"} for row_id in (-(2**63), 0, 2**63 - 1)]
    )
    table.add(sequential_rows(9))
    table.add(sequential_rows(9))
    assert table.read().select("row_id").distinct().count() == 21


def test_append_rejects_existing_row_ids(table):
    table.add(sequential_rows(3))
    with pytest.raises(DuplicateKeyError, match="in use"):
        table.add(table.read())
    assert table.add(table.read().drop("row_id")).inserted == 3
    assert table.add(table.read(), mode="overwrite").inserted == 6


def test_batch_commits_are_idempotent(table):
    assert [
        table.add(sequential_rows(2), batch=Batch("feed", batch_no)).inserted
        for batch_no in (3, 3, 2, 4)
    ] == [2, 0, 0, 2]
    assert table.add(sequential_rows(2), batch=Batch("other feed", 0)).inserted == 2


def test_add_in_batches_resumes_after_failure(spark, table, monkeypatch):
    df = spark.range(12).selectExpr("string(id) AS id", "id % 4 * 10 AS call")
    original_commit = table.store.commit

    def fail_on_third_batch(base, operation, **changes):
        if changes["progress"]["feed"] == 20:
            raise OSError("stopped")
        return original_commit(base, operation, **changes)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(table.store, "commit", fail_on_third_batch)
        table.add_in_batches(df, "call", "feed")
    assert table.count_rows() == 6
    table.add_in_batches(df, "call", "feed")
    assert [
        table.read(version).select("row_id").distinct().count()
        for version in range(1, 6)
    ] == [0, 3, 6, 9, 12]


def test_concurrent_write_raises_commit_conflict(table):
    table.add(sequential_rows(3))

    def delete_after_concurrent_append(df):
        table.add(sequential_rows(1, start=3))
        return deletions(df)

    with pytest.raises(CommitConflictError):
        table.change(delete_after_concurrent_append, "delete")
    assert table.count_rows() == 4


def test_update_reads_original_values_and_preserves_row_ids(accounts):
    original_notes = dict(values(accounts.read(), "row_id", "note"))
    assert (
        accounts.update_sql(
            {"name": "note", "note": "name || '=' || amount"}, "amount < 3"
        ).updated
        == 2
    )
    assert accounts.update({"note": "it's", "amount": None}, "name = 'x'").updated == 1
    expected = [
        ("x", None, "it's"),
        ("a", 5, "y"),
        ("z", 2, "b=2"),
        (None, 3, "n"),
        ("c", None, "w"),
    ]
    assert table_contents(accounts) == sorted(expected, key=str)
    assert {
        original_notes[row_id]
        for row_id in values(accounts.read().where("name IN ('x', 'z')"), "row_id")
    } == {"x", "z"}
    assert accounts.update({"amount": 0}).updated == 5


def test_update_validates_columns_and_values(table):
    table.add(sequential_rows(2))
    for column in ("colour", "row_id"):
        with pytest.raises(SchemaError):
            table.update({column: 1})
    with pytest.raises(PySparkException, match="128 elements"):
        table.update({"vector": [1.0]})


def test_delete_keeps_rows_where_predicate_is_null(accounts):
    assert accounts.delete("amount > 1").deleted == 3
    assert accounts.delete("amount > 1").deleted == 0
    assert table_contents(accounts) == [("a", 1, "x"), ("c", None, "w")]
    accounts.delete("0 = 0")
    assert accounts.count_rows() == 0
    assert accounts.read().columns == ["row_id", "name", "amount", "note"]


def test_upsert_inserts_only_new_keys(table):
    counts = []
    for rows in (sequential_rows(6), sequential_rows(6), sequential_rows(10)):
        table.merge(rows, MergeRules(["id"]))
        counts.append(table.count_rows())
    assert counts == [6, 6, 10]


def test_conditional_merge_with_subset_of_columns(accounts):
    source = [
        {"name": name, "amount": amount}
        for name, amount in [("a", 3), ("new", 9), (None, 7), (None, 8)]
    ]
    result = accounts.merge(
        source,
        MergeRules(
            ["name"], "source.amount > target.amount", delete_missing="amount <= 2"
        ),
    )
    assert (result.updated, result.inserted, result.deleted) == (1, 3, 1)
    unchanged_rows = [("a", 5, "y"), (None, 3, "n"), ("c", None, "w")]
    upserted_rows = [("a", 3, "x"), ("new", 9, None), (None, 7, None), (None, 8, None)]
    assert table_contents(accounts) == sorted(unchanged_rows + upserted_rows, key=str)


def test_strict_merge_rejects_duplicate_source_keys(accounts):
    before = table_contents(accounts)
    source = [{"name": "b", "amount": 8}, {"name": "b", "amount": 7}]
    with pytest.raises(DuplicateKeyError):
        accounts.merge(source, MergeRules(["name"]))
    assert table_contents(accounts) == before
    accounts.merge(
        source,
        MergeRules(["name"], delete_missing=True, sequence=["amount"], keep="first"),
    )
    assert table_contents(accounts) == [("b", 7, "z")]


def test_update_writes_only_changed_rows(spark, table):
    table.add(sequential_rows(50))
    table.update({"id": "changed"}, "id = '7'")
    assert (
        spark.read.parquet(
            table.store.path(table.store.snapshot().segments[-1].folder)
        ).count()
        == 1
    )


def test_adopted_external_files_are_not_modified_or_deleted(spark, database, tmp_path):
    path = str(tmp_path / "existing")
    spark.range(5, 8).selectExpr("id AS row_id", "string(id) AS id").write.parquet(path)
    table = database.create_table("adopted", ID_AND_VECTOR, adopt=path)
    table.delete("row_id = 7")
    table.add([{"id": "new"}])
    assert values(table.read().where("row_id > 7"), "id") == ["new"]
    database.drop_table("adopted")
    assert spark.read.parquet(path).count() == 3
