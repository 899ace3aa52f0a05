"""Tests for the storage location and cleanup of intermediate tables."""

from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from tallyhouse.concurrency import run_concurrently
from tallyhouse.sources import files
from tallyhouse.workspace import (
    materialize,
    shared_folder,
    short_lived_scratch,
    temporary_folder,
)


def make_stub_session(master, checkpoint_dir):
    context = Mock(master=master)
    context.getCheckpointDir.return_value = None
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_shared_folder_uses_configured_checkpoint_dir():
    cluster_session = make_stub_session("yarn", "hdfs:///shared/")
    assert shared_folder(cluster_session) == "hdfs:///shared"
    cluster_session.sparkContext.setCheckpointDir.assert_not_called()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_stub_session(master, None))


def test_local_session_gets_default_checkpoint_dir():
    local_session = make_stub_session("local[2]", None)
    shared_folder(local_session)
    local_session.sparkContext.setCheckpointDir.assert_called_once()


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert materialized_df.count() == 3
    assert all(
        shared_folder(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_temporary_folder_is_deleted_on_failure_without_affecting_other_data(spark):
    with pytest.raises(ConnectionError), temporary_folder(spark, "work") as temp_dir:
        result = materialize(materialize(spark.range(3), "step", temp_dir), "result")
        assert files.glob_paths(spark, f"{temp_dir}/step-*")
        raise ConnectionError
    assert not files.exists(spark, temp_dir)
    assert result.count() == 3


def test_scratch_tables_from_other_threads_are_deleted_on_context_exit(spark):
    with short_lived_scratch(spark, "batch"):
        paths = run_concurrently(
            spark,
            lambda count: materialize(spark.range(count), "step").inputFiles()[0],
            [2, 3],
        )
        assert all(files.exists(spark, path) for path in paths)
    assert not any(files.exists(spark, path) for path in paths)
    assert materialize(spark.range(3), "result").count() == 3


def test_run_concurrently_waits_for_remaining_jobs_before_raising(spark):
    completed_counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            lambda divisor: completed_counts.append(spark.range(6 // divisor).count()),
            [0, 2, 3],
        )
    assert sorted(completed_counts) == [2, 3]
