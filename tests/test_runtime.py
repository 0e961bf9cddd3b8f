"""Scratch folders and checkpoints use shared storage that survives executor loss."""

from types import SimpleNamespace

import pytest

from rentframe import runtime


def make_mock_cluster_session(conf):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context), checkpoint_dirs


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(make_mock_cluster_session({})[0])
    session, checkpoint_dirs = make_mock_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert runtime.allocate_scratch_folder(session, "job").startswith(
        "hdfs:///shared/job_"
    )
    assert checkpoint_dirs == ["hdfs:///shared"]


def test_materialise_checkpoints_to_shared_folder(spark):
    checkpointed_rdd = (
        runtime.materialise(spark.range(5))._jdf.queryExecution().analyzed().rdd()
    )
    assert (
        spark.conf.get("spark.checkpoint.dir")
        in checkpointed_rdd.getCheckpointFile().get()
    )


def test_discard_only_deletes_scratch_folders_of_current_run(spark, tmp_path):
    with pytest.raises(ValueError, match="not a scratch folder"):
        runtime.discard_scratch(spark, str(tmp_path))
    folder = runtime.allocate_scratch_folder(spark, "test")
    runtime.touch(spark, f"{folder}/marker")
    runtime.discard_scratch(spark, folder)
    assert tmp_path.exists() and not runtime.path_exists(spark, folder)


def test_detached_folder_survives_parent_deletion(spark, tmp_path):
    with pytest.raises(ValueError, match="not a scratch folder"):
        runtime.detach_scratch_folder(spark, str(tmp_path))
    parent = runtime.allocate_scratch_folder(spark, "test")
    folder = runtime.allocate_folder(parent, "version")
    runtime.touch(spark, f"{folder}/marker")
    detached_folder = runtime.detach_scratch_folder(spark, folder)
    runtime.discard_scratch(spark, parent)
    assert tmp_path.exists() and runtime.list_folder(spark, detached_folder) == [
        "marker"
    ]


def test_change_extensions_only_renames_non_empty_matching_files(spark, tmp_path):
    ignored_files = {"empty.txt": "", "notes.md": "x"}
    for name, text in ({f"{n}.txt": str(n) for n in range(70)} | ignored_files).items():
        (tmp_path / name).write_text(text)
    runtime.change_extensions(spark, str(tmp_path), ".txt", ".log")
    actual = {file.name: file.read_text() for file in tmp_path.iterdir()}
    assert actual == {f"{n}.log": str(n) for n in range(70)} | ignored_files


def test_run_concurrently_propagates_exceptions(spark):
    assert runtime.run_concurrently(
        spark, spark.range(2).count, spark.range(3).count
    ) == [2, 3]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)


def test_step_runner_retains_only_latest_result(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    df = runtime.materialise_as_table(session.range(3))

    def double_ids():
        return df.selectExpr("2 * id AS id")

    def double_ids_with_nested_runner():
        nested_runner = runtime.StepRunner()
        nested_runner.run(double_ids)
        return runtime.materialise_as_table(nested_runner.run(double_ids))

    runner = runtime.StepRunner()
    for step in (double_ids, double_ids_with_nested_runner, double_ids):
        df = runner.run(step)
        assert len(list(tmp_path.glob("rows_*"))) == 2
    assert sorted(df.collect()) == [(0,), (8,), (16,)]
