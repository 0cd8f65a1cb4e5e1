from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from loanatlas import scratch
from loanatlas.errors import JobError
from loanatlas.files import Folder
from loanatlas.sources import tables
from loanatlas.sources.tables import Table
from tests.tables import make_df, collect_sorted, settings

TABLE_SCHEMA = "id INT, part INT, value STRING"


@pytest.fixture
def table_with(spark, tmp_path):
    def create_table(*rows, **table_options):
        table = Table(
            spark,
            str(tmp_path / "table"),
            StructType.fromDDL(TABLE_SCHEMA),
            **table_options
        )
        table.replace(make_df(spark, TABLE_SCHEMA, rows))
        return table

    return create_table


def test_failed_write_commits_no_partial_data(spark, table_with):
    table = table_with((1, 1, "old"))
    failing_df = spark.range(0, 100, 1, 4).selectExpr(
        "id", "IF(id = 99, raise_error('stop'), 'x') AS value"
    )
    with pytest.raises(Exception, match="stop"):
        table.replace(failing_df)
    assert collect_sorted(table.read()) == [(1, 1, "old")]


def test_overwriting_table_from_itself_preserves_reader_snapshot(table_with):
    table = table_with((1, 1, "old"))
    snapshot_df = table.read()
    assert (
        table.replace(
            snapshot_df.selectExpr("'new' AS VALUE", "id + 1 AS Id", "0 AS extra")
        )
        == 1
    )
    assert collect_sorted(table.read()) == [(2, None, "new")]
    assert collect_sorted(snapshot_df) == [(1, 1, "old")]
    [superseded_path] = table.superseded()
    assert superseded_path in snapshot_df.inputFiles()[0]


def test_replace_partitions_does_not_rewrite_other_partitions(spark, table_with):
    table = table_with((1, 1, "a"), (2, 2, "b"), (3, -3, "c"), partition_by="part")
    original_files = table.read([-3]).inputFiles()
    table.replace_partitions(make_df(spark, TABLE_SCHEMA, [(4, 1, "d")]), [2])
    assert collect_sorted(table.read()) == [(3, -3, "c"), (4, 1, "d")]
    assert table.read([-3]).inputFiles() == original_files


def test_append_raises_on_null_partition_value(spark, table_with):
    table = table_with(partition_by="part")
    with pytest.raises(JobError, match="part is null"):
        table.append(make_df(spark, TABLE_SCHEMA, [(1, 1, "a"), (2, None, "b")]))
    assert collect_sorted(table.read()) == []


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_upserts_apply_in_order_and_survive_compaction(
    spark, table_with, monkeypatch, partition_by
):
    monkeypatch.setattr(tables, "MAX_PARTS", 3)
    table = table_with(
        (1, 1, "a"), (2, 2, "b"), key=["id", "part"], partition_by=partition_by
    )
    table.upsert(
        make_df(spark, TABLE_SCHEMA, [(1, 1, "c"), (2, 2, "c"), (3, 1, "d")]),
        notes={"batch": 1},
    )
    table.upsert(
        make_df(spark, TABLE_SCHEMA, [(1, 1, None)]),
        remove=make_df(spark, TABLE_SCHEMA, [(2, 2)]),
    )
    assert collect_sorted(table.read()) == [(1, 1, None), (3, 1, "d")]
    table.upsert(make_df(spark, TABLE_SCHEMA, [(4, 2, "e")]))
    assert collect_sorted(table.read()) == [(1, 1, None), (3, 1, "d"), (4, 2, "e")]
    assert (len(table.superseded()), table.notes()) == (3, {"batch": 1})


def test_appends_preserve_duplicates_and_are_compacted(spark, table_with, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PARTS", 3)
    table = table_with()
    for _ in range(5):
        table.append(make_df(spark, TABLE_SCHEMA, [(1, 1, "a")]))
    assert collect_sorted(table.read()) == [(1, 1, "a")] * 5
    assert len({Path(uri).parent for uri in table.read().inputFiles()}) <= 3


def test_small_upserts_are_compacted_without_rewriting_large_base(
    spark, table_with, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PARTS", 3)
    table = table_with(*((row_id, 1, "old") for row_id in range(100)), key=["id"])
    base_files = set(table.read().inputFiles())
    for row_id in range(5):
        deletes_df = make_df(spark, TABLE_SCHEMA, [(50 + row_id,)])
        table.upsert(
            make_df(spark, TABLE_SCHEMA, [(row_id, 1, "new")]), remove=deletes_df
        )
    assert base_files < set(table.read().inputFiles())
    assert collect_sorted(table.read().groupBy("value").count()) == [
        ("new", 5),
        ("old", 90),
    ]
    assert Table(spark, table.path, key=["id"]).read().count() == 95


def test_control_file_cannot_be_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("1.json", "año")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "other")
    assert folder.read_text("1.json") == "año"


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {scratch.CHECKPOINT_DIR_KEY: str(tmp_path)}):
            materialized_df = scratch.materialize(spark.range(3))
    assert all(
        tmp_path in Path(uri.removeprefix("file://")).parents
        for uri in materialized_df.inputFiles()
    )


def test_workspace_cleans_up_only_its_own_intermediate_results(spark):
    def input_files_exist(df):
        return all(
            Path(uri.removeprefix("file://")).exists() for uri in df.inputFiles()
        )

    external_df = scratch.materialize(spark.range(3))
    with scratch.workspace(spark):
        [workspace_df] = scratch.run_concurrently(
            spark, lambda: scratch.materialize(external_df)
        )
        assert input_files_exist(workspace_df)
    assert (input_files_exist(external_df), input_files_exist(workspace_df)) == (
        True,
        False,
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_shared_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(
        master=master, applicationId="app", getCheckpointDir=lambda: None
    )
    with pytest.raises(JobError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.new_scratch_path(
            SimpleNamespace(sparkContext=spark_context, conf={}), "step"
        )
