import pytest
from pyspark.sql import functions as F

from spendscope import execution
from spendscope.operators.key_filter import KeyFilter
from spendscope.sources.versioned import UpsertTable
from tests.builders import make_df
from tests.compare import values

ROW_COUNT = 30_000


@pytest.fixture
def table(spread_spark):
    """Return skewed rows: a third are exact duplicates of one hot key, a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END AS k"
    return spread_spark.range(ROW_COUNT, numPartitions=40).selectExpr(
        "'same' AS payload", key_expr
    )


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = range(0, ROW_COUNT, 10)
    unmatched_df, candidates_df = KeyFilter(spark.range(0, ROW_COUNT, 10)).split(
        spark.range(ROW_COUNT)
    )
    candidate_ids = set(values(candidates_df, "id"))
    assert candidate_ids >= set(keys)
    assert len(candidate_ids) - len(keys) < 0.05 * ROW_COUNT
    assert sorted([*candidate_ids, *values(unmatched_df, "id")]) == list(
        range(ROW_COUNT)
    )


def test_key_filter_passes_all_rows_on_key_type_mismatch(spark):
    int_keys_df = spark.range(100).selectExpr("int(id) AS id")
    unmatched_df, candidates_df = KeyFilter(spark.range(10)).split(int_keys_df)
    assert (unmatched_df.count(), candidates_df.count()) == (0, 100)


def test_upsert_applies_changes_above_broadcast_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(execution, "MAX_BROADCAST_ROWS", 10)
    target_table = UpsertTable(spark, str(tmp_path / "table"), ["id"])
    target_table.upsert(spark.range(1000).withColumn("state", F.lit("old")), F.lit(1))
    changes_df = spark.range(950, 1050).withColumn("state", F.lit("new"))
    target_table.upsert(changes_df, F.lit(2), deleted=F.col("id") < 960)
    expected = dict.fromkeys(range(950), "old") | dict.fromkeys(range(960, 1050), "new")
    assert sorted(target_table.read().collect()) == sorted(expected.items())
