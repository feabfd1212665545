from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from spendscope import execution
from spendscope.errors import ConfigurationError


class StubSparkContext:
    """SparkContext stub that starts without a checkpoint directory."""

    def __init__(self, master):
        self.master, self.folder = master, None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, checkpoint_dir):
        self.folder = checkpoint_dir


def session(master, **conf):
    return SimpleNamespace(sparkContext=StubSparkContext(master), conf=conf)


def test_work_dir_uses_configured_checkpoint_dir():
    yarn_session = session("yarn", **{"spark.checkpoint.dir": "hdfs:///shared"})
    assert execution.unique_work_dir(yarn_session, "job").startswith(
        "hdfs:///shared/spendscope/job-"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        execution.get_shared_dir(session(master))


def test_local_mode_reuses_temp_dir():
    local_session = session("local[4]")
    assert execution.get_shared_dir(local_session) == execution.get_shared_dir(
        local_session
    )


def test_only_small_dataframes_are_broadcast(spread_spark, monkeypatch):
    monkeypatch.setattr(execution, "MAX_BROADCAST_ROWS", 10)

    def get_join_plan(row_count):
        lookup_df = execution.broadcast_if_small(spread_spark.range(row_count))
        joined_df = spread_spark.range(99).join(lookup_df, "id")
        return str(joined_df._jdf.queryExecution().executedPlan())

    assert "BroadcastHashJoin" in get_join_plan(10)
    assert "Broadcast" not in get_join_plan(11)


def test_fits_broadcast_accounts_for_row_size(spark):
    assert execution.fits_broadcast(
        spark.range(40).selectExpr("repeat('x', 1024) AS text")
    )
    assert not execution.fits_broadcast(
        spark.range(40).selectExpr("repeat('x', 1048576) AS text")
    )


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert execution.map_concurrently(
        spark, lambda n: spark.range(n).count(), [3, 1]
    ) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        execution.run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_cloned_session_has_independent_copy_of_config(spread_spark):
    cloned_session = execution.clone_session(spread_spark)
    assert cloned_session.conf.getAll == spread_spark.conf.getAll
    cloned_session.conf.set("spark.sql.shuffle.partitions", "3")
    assert spread_spark.conf.get("spark.sql.shuffle.partitions") == "5"


def test_observed_write_keeps_caller_session_serializable(spark, tmp_path):
    caller_session = spark.newSession()
    observed_df, observation = execution.observe_metrics(
        caller_session.range(4), F.sum("id").alias("total")
    )
    observed_df.write.parquet(str(tmp_path / "numbers"))
    assert observation.get == {"total": 6}
    assert caller_session._jvm.org.apache.spark.util.Utils.serialize(
        caller_session._jsparkSession
    )


def test_checkpoint_projection_is_not_checkpointed_again(spark, monkeypatch):
    checkpointed_df = execution.checkpoint(
        spark.range(3).selectExpr("id", "-id AS other")
    )
    monkeypatch.setattr(type(checkpointed_df), "checkpoint", None)
    assert execution.checkpoint(
        execution.checkpoint_columns(checkpointed_df, "other")
    ).columns == ["other"]
