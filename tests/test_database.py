"""Creating, listing, renaming and dropping tables."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from seekframe import Database
from seekframe.errors import AlreadyExistsError, NotFoundError, SchemaError
from tests.support import ID_AND_VECTOR, sequential_rows


def test_empty_table_preserves_schema(spark, database):
    assert database.table_names() == []
    database.create_table("any name/../will do", ID_AND_VECTOR)
    reopened = Database(spark, f"file://{database.folder}").open_table(
        "any name/../will do"
    )
    assert reopened.schema == ID_AND_VECTOR
    assert reopened.count_rows() == 0


def test_duplicate_table_name_requires_exist_ok_and_matching_schema(database):
    database.create_table("t", ID_AND_VECTOR).add(sequential_rows(2))
    with pytest.raises(AlreadyExistsError):
        database.create_table("t", ID_AND_VECTOR)
    with pytest.raises(SchemaError):
        database.create_table("t", StructType(ID_AND_VECTOR.fields[:1]), exist_ok=True)
    assert database.create_table("t", ID_AND_VECTOR, exist_ok=True).count_rows() == 2


def test_metadata_column_names_are_reserved(database):
    with pytest.raises(SchemaError):
        database.create_table("t", StructType.fromDDL("_version int"))
    assert database.table_names() == []


def test_missing_table_raises_unless_ignored(database):
    for action in (database.open_table, database.drop_table):
        with pytest.raises(NotFoundError):
            action("missing")
    assert database.drop_table("missing", ignore_missing=True) is None


def test_rename_preserves_rows(database):
    database.create_table("a", ID_AND_VECTOR).add(sequential_rows(3))
    database.create_table("taken", ID_AND_VECTOR)
    with pytest.raises(AlreadyExistsError):
        database.rename_table("a", "taken")
    database.rename_table("a", "b")
    assert database.table_names() == ["b", "taken"]
    assert database.open_table("b").count_rows() == 3


def test_drop_removes_only_target_table_and_its_data(database):
    target, other = (
        database.create_table(name, ID_AND_VECTOR) for name in ("doomed", "other")
    )
    target.add(sequential_rows(2))
    other.add(sequential_rows(3))
    assert database.drop_table("doomed") is None
    assert not Path(target.store.folder).exists()
    with pytest.raises(NotFoundError):
        target.count_rows()
    assert database.table_names() == ["other"]
    assert other.count_rows() == 3


def test_drop_preserves_directories_not_created_by_this_process(
    spark, database, tmp_path
):
    database.create_table("t", ID_AND_VECTOR)
    copied_db = Database(
        spark, str(shutil.copytree(database.folder, tmp_path / "copy"))
    )
    (retained_dir,) = copied_db.drop_all_tables()
    assert copied_db.table_names() == []
    assert Path(retained_dir).is_dir()
