"""Test output folders, checkpointing, and size-based broadcasting and repartitioning."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col, lit, spark_partition_id

from foldwise import runtime
from foldwise.operators.joins import attach
from foldwise.sources.outputs import OutputFolder, fingerprint
from foldwise.sources.tables import from_records
from tests.support import list_checkpoints, get_physical_plan, settings


def test_failed_write_preserves_previous_table_version(spark, folder):
    folder.write("numbers", spark.range(3))
    failing_df = spark.range(9).filter(assert_true(col("id") < 8).isNull())
    with pytest.raises(Exception, match="is not true"):
        folder.write("numbers", failing_df)
    assert folder.read("numbers").count() == 3
    assert folder.write("numbers", spark.range(5)).count() == 5


def test_stage_is_built_only_once(spark, folder):
    with pytest.raises(FileNotFoundError):
        folder.read("step")
    folder.stage("step", lambda: spark.range(2))
    assert OutputFolder(spark, folder.path).stage("step", pytest.fail).count() == 2


def test_empty_partitioned_table_preserves_schema(spark, folder):
    empty_df = from_records(spark, [], "split string, id bigint")
    assert (
        folder.write("empty", empty_df, partitionBy="split").dtypes == empty_df.dtypes
    )


def test_upsert_keeps_latest_row_without_shuffle_on_read(spark, folder):
    for batch in (
        [(1, 5), (2, None), (None, 1)],
        [(1, 3)],
        [(2, 1), (2, 2), (None, 2), (3, None)],
    ):
        folder.upsert(
            "table", from_records(spark, batch, "key int, at int"), ["key"], ["at"]
        )
    stored_df = folder.read("table")
    assert sorted(stored_df.collect(), key=str) == [
        (1, 5),
        (2, 2),
        (3, None),
        (None, 2),
    ]
    assert "Exchange" not in get_physical_plan(stored_df)


def test_upsert_rewrites_only_files_with_outdated_rows(spark, folder):
    def upsert_and_list_files(keys_df, version):
        folder.upsert_unique(
            "table", keys_df.withColumn("at", lit(version)), ["id"], ["at"]
        )
        return set(folder.read("table").inputFiles())

    initial_files = upsert_and_list_files(spark.range(0, 100, numPartitions=10), 1)
    files_after_insert = upsert_and_list_files(
        spark.range(100, 110, numPartitions=1), 1
    )
    files_after_update = upsert_and_list_files(spark.range(18, 22, numPartitions=1), 2)
    assert (
        len(initial_files),
        len(initial_files - files_after_insert),
        len(files_after_insert - files_after_update),
    ) == (10, 0, 2)
    assert sorted(folder.read("table").collect()) == [
        (n, 1 + (18 <= n < 22)) for n in range(110)
    ]


def test_resuming_run_requires_same_input_and_settings(spark, folder):
    folder.claim("run", rows=fingerprint(spark.range(9)), sizes=(1, 2))
    folder.claim("run", rows=fingerprint(spark.range(8, -1, -1)), sizes=(1, 2))
    with pytest.raises(ValueError, match="other rows$"):
        folder.claim("run", rows=fingerprint(spark.range(1, 10)), sizes=(1, 2))


def test_job_without_output_folder_logs_default_path(spark, caplog):
    assert OutputFolder.for_job(spark, "job").path in caplog.text


def test_output_folder_deletes_only_its_own_superseded_versions(spark, folder):
    OutputFolder(spark, folder.path).save("model", {"by": "an earlier run"})
    for epoch in range(3):
        folder.save("model", {"epoch": epoch})
    folder.drop_own_superseded("model")
    versions = sorted(path.name[:8] for path in Path(folder.path, "model").iterdir())
    assert versions == ["00000001", "00000004"] and folder.load("model") == {"epoch": 2}


def test_loop_deletes_intermediate_checkpoints_and_retains_result(spark):
    df = input_df = runtime.materialize(spark.range(3))
    initial_checkpoints = list_checkpoints(spark)
    with runtime.TemporaryCheckpoints() as checkpoints:
        for _ in range(3):
            df = runtime.materialize(df.withColumn("id", col("id") * 2))
            checkpoints.drop_all_but(df)
            assert len(list_checkpoints(spark) - initial_checkpoints) == 1
        runtime.materialize(df.limit(0))
        checkpoints.keep(df)
    assert len(list_checkpoints(spark) ^ initial_checkpoints) == 1
    assert sorted(row.id for row in df.union(input_df).collect()) == [0, 0, 1, 2, 8, 16]


def test_outer_scope_deletes_retained_inner_checkpoints_on_error(spark):
    input_df = runtime.materialize(spark.range(3))
    initial_checkpoints = list_checkpoints(spark)
    with pytest.raises(ValueError), runtime.TemporaryCheckpoints():
        with runtime.TemporaryCheckpoints() as inner_scope:
            retained_df = inner_scope.keep(runtime.materialize(input_df))
        assert retained_df.count() == 3
        with runtime.TemporaryCheckpoints() as inner_scope:
            inner_scope.keep(input_df)
    assert list_checkpoints(spark) == initial_checkpoints and input_df.count() == 3


def make_fake_session(master, conf):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context), checkpoint_dirs


def test_checkpoint_dir_is_read_from_cluster_config():
    session, checkpoint_dirs = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert (
        [runtime.get_checkpoint_dir(session)] == checkpoint_dirs == ["hdfs:///shared"]
    )


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(make_fake_session("yarn", {})[0])


@pytest.mark.parametrize("value", ["id", "CAST(id AS string)"])
@pytest.mark.parametrize(("max_bytes", "is_broadcast"), [(10_000, True), (100, False)])
def test_broadcasts_only_when_measured_size_is_within_threshold(
    spark, like_a_cluster, value, max_bytes, is_broadcast
):
    lookup_df = spark.range(100).selectExpr("id", f"{value} AS value")
    with settings(spark, {runtime.BROADCAST_BYTES_KEY: max_bytes}):
        joined_df = spark.range(1000).join(runtime.broadcast_if_small(lookup_df), "id")
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast


def test_large_table_is_not_broadcast_despite_small_size_estimate(spark):
    df = spark.range(1000)
    lookup_df = spark.range(100).withColumn("n", lit(1))
    assert "BroadcastHashJoin" in get_physical_plan(df.join(lookup_df, "id"))
    with settings(spark, {runtime.BROADCAST_BYTES_KEY: 100}):
        joined_df = df.join(runtime.broadcast_if_small(lookup_df), "id")
        salted_df = attach(df, lookup_df, "id", "n", "id", "inner")
    assert len(joined_df.collect()) == len(salted_df.collect()) == 100
    assert "Broadcast" not in get_physical_plan(
        joined_df
    ) and "SortMergeJoin" in get_physical_plan(salted_df)


@pytest.mark.parametrize(("how", "n_rows"), [("left", 3000), ("inner", 2000)])
def test_salted_join_distributes_hot_key_across_partitions(
    spark, like_a_cluster, nothing_is_small, how, n_rows
):
    skewed_df = spark.range(3000).selectExpr("id", "IF(id < 1000, 0, id) AS key")
    counts_df = skewed_df.filter("key < 2000").groupBy("key").count()
    joined_df = attach(skewed_df, counts_df, "key", "count", "id", how)
    actual = joined_df.withColumn("task", spark_partition_id()).collect()
    expected = [1000] * 1000 + [1] * 1000 + [None] * 1000
    assert [row["count"] for row in sorted(actual, key=lambda row: row.id)] == expected[
        :n_rows
    ]
    assert len({row.task for row in actual if row.key == 0}) > 10


def test_repartitions_only_small_input(spark):
    assert "Exchange" in get_physical_plan(
        runtime.repartition_if_small(spark.range(10), "id")
    )
    assert "Exchange" not in get_physical_plan(
        runtime.repartition_if_small(spark.range(10**12), "id")
    )
