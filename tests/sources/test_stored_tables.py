from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shadowsift.session import session_settings
from shadowsift.sources.folders import (
    LOCAL_FOLDER_ENV_VAR,
    Folder,
    materialize,
    new_shared_folder,
)
from shadowsift.sources.journal import Journal, current_result, publish
from shadowsift.sources.keyed_table import KeyedTable
from shadowsift.sources.local import create_local_df
from tests.support import assert_rows_equal


def test_materialize_writes_to_session_checkpoint_dir(spark, tmp_path):
    settings = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with session_settings(spark, settings), session_settings(
        spark, {"spark.checkpoint.dir": tmp_path}
    ):
        materialized_df = materialize(spark.range(3))
    assert all(
        file.startswith(tmp_path.as_uri()) for file in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 3


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_shared_folder(cluster_session, "test")


def test_failed_publish_preserves_previous_result_and_unrelated_files(spark, output):
    with pytest.raises(FileNotFoundError):
        current_result(spark, output)
    with publish(spark, output, "job") as folder:
        folder.write("rows", spark.range(1))
    Path(output, "notes.txt").write_text("mine")
    Path(output, "_committed", ".hidden").touch()
    with pytest.raises(InterruptedError), publish(spark, output, "job") as folder:
        folder.write("rows", spark.range(2))
        raise InterruptedError
    assert current_result(spark, output).read("rows").count() == 1
    with publish(spark, output, "job") as folder:
        folder.write("rows", spark.range(3))
    assert current_result(spark, output).read("rows").count() == 3
    assert Path(output, "notes.txt").read_text() == "mine"


def test_keyed_table_applies_upserts_and_deletes_across_compactions(spark, output):
    journal = Journal(Folder(spark, output))
    schema = "k int, v int"
    table, expected = KeyedTable(journal, "t", ["k"], schema, min_updates=2), {}
    assert_rows_equal(table.read(), [])
    for step, changes in enumerate(
        [{1: 1, 2: 2, 9: -1}, {2: None, 3: 3}, {1: -1}, {3: -1}, {}, {1: 7}, {4: 4}]
    ):
        with journal.append(f"step-{step}") as entry:
            table.upsert(
                entry,
                create_local_df(spark, list(changes.items()), schema),
                delete_where=F.col("v") < 0,
            )
        expected = {
            key: value for key, value in {**expected, **changes}.items() if value != -1
        }
        assert_rows_equal(table.read(), expected.items())
    assert all("step-6" in file for file in table.read().inputFiles())


def test_small_updates_do_not_rewrite_a_large_table(spark, output):
    journal = Journal(Folder(spark, output))
    table = KeyedTable(journal, "t", ["id"], "id bigint, v bigint", min_updates=1)
    for step, n_rows in enumerate([10_000, 1, 1, 1]):
        with journal.append(f"step-{step}") as entry:
            table.upsert(
                entry,
                spark.range(n_rows, numPartitions=1).withColumn(
                    "v", F.xxhash64("id", F.lit(step))
                ),
            )
    assert [entry.read("t").count() for entry in journal.entries()] == [10_000, 1, 1, 1]
    assert table.read().count() == 10_000


def test_local_session_without_checkpoint_dir_falls_back_to_env_var_or_warehouse(
    monkeypatch,
):
    spark_context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    local_session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "warehouse"}, sparkContext=spark_context
    )
    monkeypatch.delenv(LOCAL_FOLDER_ENV_VAR, raising=False)
    assert (
        new_shared_folder(local_session, "test").parent.path == "warehouse/shadowsift"
    )
    monkeypatch.setenv(LOCAL_FOLDER_ENV_VAR, "mine")
    assert new_shared_folder(local_session, "test").parent.path == "mine"
