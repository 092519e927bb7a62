"""Tests for the README examples, the CLI, job reruns and scratch directories."""

import re
import runpy
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from seekframe.__main__ import main
from seekframe.errors import SchemaError, SeekframeError
from seekframe.jobs.loads import append_batches
from seekframe.jobs.registry import all_jobs
from seekframe.session import materialize, create_scratch_folder, temporary_scratch
from tests.awkward_tables import write_tables
from tests.expectations import check_result
from tests.support import values


def test_readme_examples_run(spark, tmp_path):
    readme = Path(__file__).parents[1] / "README.md"
    script = tmp_path / "examples.py"
    script.write_text(
        "\n".join(re.findall(r"```python\n(.*?)```", readme.read_text(), re.DOTALL))
    )
    script_globals = runpy.run_path(str(script))
    assert values(script_globals["hits"].orderBy("rank"), "_distance") == pytest.approx(
        [0.8, 2.0]
    )
    assert values(script_globals["hybrid"], "id") == ["c", "b", "a"]


def test_cli_lists_and_runs_jobs(spark, awkward_dir, tmp_path, capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(all_jobs())
    main(
        [
            "run",
            "delete_where",
            awkward_dir,
            "--database",
            f"{tmp_path}/db",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    check_result("delete_where", spark.read.parquet(f"{tmp_path}/out"), awkward_dir)


@pytest.mark.parametrize(
    "name", ["append_batches", "update_sql_expressions", "upsert_batches_optimize"]
)
def test_rerun_on_same_database_is_idempotent(spark, awkward_dir, tmp_path, name):
    for _ in range(2):
        result_df = all_jobs()[name].run(spark, awkward_dir, str(tmp_path))
    check_result(name, result_df, awkward_dir)


@pytest.mark.parametrize("name", ["append_batches", "merge_upsert"])
def test_rerun_ingests_new_feed_records(spark, tmp_path, name):
    changes = [{"change_id": i, "batch_no": i, "id": str(i)} for i in range(2)]
    for row_count in (1, 2):
        data_dir = write_tables(tmp_path, {"passage_changes": changes[:row_count]})
        assert (
            all_jobs()[name].run(spark, data_dir, str(tmp_path / "database")).count()
            == row_count
        )


def test_rejects_feed_with_undeclared_column(spark, tmp_path):
    feed_path = Path(write_tables(tmp_path, {})) / "passage_changes.parquet"
    changes = pq.read_table(feed_path)
    pq.write_table(changes.append_column("colour", changes["id"]), feed_path)
    with pytest.raises(SchemaError, match="colour"):
        append_batches(spark, str(tmp_path))


def test_temporary_scratch_removes_only_its_own_files(spark, tmp_path):
    outer_df = materialize(spark.range(3))
    with temporary_scratch(spark):
        inner_df = materialize(outer_df)
        explicit_path_df = materialize(inner_df, str(tmp_path / "named"))
    assert not any(Path(urlparse(file).path).exists() for file in inner_df.inputFiles())
    assert outer_df.count() == explicit_path_df.count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SeekframeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(sparkContext=spark_context, conf={}), "stage"
        )
    configured_spark = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert create_scratch_folder(configured_spark, "stage").startswith(
        "hdfs:///shared/stage-"
    )
