"""Tests for scratch directories and atomic table writes."""

from types import SimpleNamespace

import pytest

from footfall.folders import HadoopPath, OwnedDirectory
from footfall.session import (
    CHECKPOINT_SETTING,
    materialize,
    new_workspace_path,
    get_scratch_dir,
)
from footfall.sinks.parquet import (
    AppendTable,
    DatePartitionedTable,
    VersionedTable,
    safe_folder_name,
    folder_name_of,
)
from tests.support import evaluate_expression, collect_values


def test_scratch_paths_are_under_shared_directory(spark):
    shared_dir = spark.conf.get(CHECKPOINT_SETTING)
    assert new_workspace_path(spark, "job").startswith(f"{shared_dir}/job-")
    assert collect_values(materialize(spark.range(2)), "id") == [0, 1]
    assert shared_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_shared_directory_config():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_scratch_dir(cluster_session)


def test_append_is_idempotent_per_load_id(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"), "id bigint")
    assert table.read().isEmpty()
    table.append(spark.range(2), "first")
    table.append(spark.range(5), "first")
    table.append(spark.range(1), "second")
    assert collect_values(table.read(), "id") == [0, 0, 1]


def test_retention_removes_only_versions_from_current_run(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), "id bigint").replace(spark.range(1))
    table = VersionedTable(spark, str(tmp_path), "id bigint", keep=1)
    table.replace(spark.range(2))
    table.replace(spark.range(3))
    assert [version.name for version in table.versions.all()] == [
        "v000000001",
        "v000000003",
    ]
    assert collect_values(table.read(), "id") == [0, 1, 2]


def test_retention_keeps_versions_with_current_date_partitions(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path), "id int", "day", keep=1)
    for row_id, day in enumerate([1, 2, 2, 2, 2]):
        table.replace(spark.sql(f"SELECT {row_id} AS id, DATE '2024-03-0{day}' AS day"))
    assert [table.versions.number(version) for version in table.versions.all()] == [
        1,
        4,
        5,
    ]
    assert collect_values(table.read(), "id") == [0, 4]


def test_owned_directory_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedDirectory(HadoopPath(spark, str(tmp_path)))


def test_folder_names_are_sanitized_and_match_column_expression(spark):
    names = [
        "above-+5-topic",
        "..",
        "a/b",
        "_hidden",
        "",
        "a*",
        "이름",
        "x" * 300,
        "a\n",
    ]
    assert evaluate_expression(spark, names, folder_name_of) == {
        name: safe_folder_name(name) for name in names
    }
    assert [name for name in names if safe_folder_name(name) == name] == [
        "above-+5-topic"
    ]
