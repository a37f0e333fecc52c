from types import SimpleNamespace

import pytest

from tillworks.session import (
    run_in_parallel,
    checkpoint_reliably,
    scratch_folder,
    set_defaults,
    get_shared_dir,
)


class FakeSparkContext:
    """A SparkContext stub that starts with no checkpoint directory."""

    def __init__(self, master):
        self.master, self.folder = master, None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, directory):
        self.folder = directory


def test_cluster_session_uses_configured_checkpoint_dir():
    session = SimpleNamespace(
        sparkContext=FakeSparkContext("yarn"),
        conf={"spark.checkpoint.dir": "hdfs:///shared"},
    )
    assert scratch_folder(session, "job").startswith("hdfs:///shared/job-")


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=FakeSparkContext("yarn"), conf={}))


def test_local_session_gets_default_checkpoint_dir():
    assert get_shared_dir(
        SimpleNamespace(sparkContext=FakeSparkContext("local[2]"), conf={})
    )


def test_checkpointed_df_reads_from_reliable_checkpoint(spark):
    lineage = (
        checkpoint_reliably(spark.range(3))
        ._jdf.queryExecution()
        .toRdd()
        .toDebugString()
    )
    assert "ReliableCheckpointRDD" in lineage


def test_defaults_do_not_override_explicit_config(spark):
    set_defaults(
        spark, {"spark.sql.shuffle.partitions": "3", "tillworks.test.setting": "on"}
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("tillworks.test.setting") == "on"


def test_run_in_parallel_preserves_order_and_propagates_errors(spark):
    assert run_in_parallel(spark, spark.range(5).count, spark.range(2).count) == [5, 2]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda: 1, lambda: 1 / 0)
