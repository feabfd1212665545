"""A training pass shuffles partial sums only if they are too large to collect on the driver."""

import pytest

from spendscope.churn import passes


@pytest.mark.parametrize(("limit", "stages"), [(9 * 2 * 8, 1), (9 * 2 * 8 - 1, 2)])
def test_sum_arrays_shuffles_only_above_fetch_limit(spark, monkeypatch, limit, stages):
    monkeypatch.setattr(passes, "MAX_FETCHED_BYTES", limit)
    sc = spark.sparkContext
    job_group = f"sums within {limit} bytes"
    df = spark.range(100, numPartitions=9).selectExpr("id", "1 AS one")
    arrays_rdd = passes.cache_partition_arrays(df, df.columns)
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        sums = passes.sum_arrays(
            arrays_rdd.map(lambda array: array.sum(axis=0)), size=2
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
        arrays_rdd.unpersist()
    assert sums.tolist() == [4950, 100]
    [job_id] = sc.statusTracker().getJobIdsForGroup(job_group)
    assert len(sc.statusTracker().getJobInfo(job_id).stageIds) == stages


def test_partition_arrays_preserve_row_order_across_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    df = session.range(60, numPartitions=3).filter("id >= 20")
    arrays_rdd = passes.cache_partition_arrays(df, ["id", df.id % 2 == 0, "id"])
    try:
        assert arrays_rdd.getStorageLevel().deserialized
        arrays = arrays_rdd.collect()
    finally:
        arrays_rdd.unpersist()
    assert [array.shape for array in arrays] == [(0, 3), (20, 3), (20, 3)]
    assert arrays[2].tolist() == [[n, n % 2 == 0, n] for n in range(40, 60)]
