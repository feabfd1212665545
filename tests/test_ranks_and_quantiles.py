from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spendscope import execution
from spendscope.functions.bands import quantile_bin
from spendscope.operators import quantiles
from spendscope.operators.quantiles import (
    exact_quantiles,
    interpolate_quantile,
    quantile_edges,
)
from spendscope.operators.ranking import rank_within_group, top_rows
from tests.builders import make_df
from tests.compare import collect_by_key, rows


def assert_quantiles_match_numpy(spark, groups: dict[str, np.ndarray], num_bins: int):
    data = [(name, float(value)) for name, values in groups.items() for value in values]
    df = make_df(spark, "g string, x double", [*data, ("only null", None), (None, 1.0)])
    quantiles_df = exact_quantiles(df.repartition(7), "g", "x", num_bins)
    edges = {
        (g, k): x
        for g, k, x in rows(
            quantiles_df.select("g", "edge", interpolate_quantile(num_bins))
        )
    }
    assert edges == {
        (name, edge): pytest.approx(
            np.quantile(values, edge / num_bins), rel=1e-9, abs=1e-12
        )
        for name, values in groups.items()
        for edge in range(1, num_bins)
    }


@pytest.mark.parametrize("broadcast_limit", [execution.MAX_BROADCAST_ROWS, 0])
def test_ranks_match_pandas_across_range_partitions(
    spread_spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(execution, "MAX_BROADCAST_ROWS", broadcast_limit)
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {
            "id": range(5000),
            "g": rng.choice(["huge", "small", "tiny"], 5000, p=[0.9, 0.099, 0.001]),
            "x": np.where(rng.random(5000) < 0.5, 7, rng.integers(0, 50, 5000)),
        }
    )
    df = make_df(spread_spark, "id long, g string, x long", pdf.itertuples(index=False))
    ranked_by_id = collect_by_key(
        rank_within_group(df.repartition(4), "g", ["x", "id"]), "id"
    )
    grouped = pdf.groupby("g")["x"]
    assert [ranked_by_id[n].rank for n in pdf.id] == grouped.rank(
        method="first"
    ).tolist()
    assert [ranked_by_id[n].group_size for n in pdf.id] == grouped.transform(
        "size"
    ).tolist()


def test_ranking_handles_empty_input(spark):
    assert (
        rank_within_group(make_df(spark, "g int, x int", []), "g", ["x"]).count() == 0
    )


def test_top_rows_are_numbered_in_order(spark):
    df = make_df(
        spark, "name string, x int", [("c", 2), ("d", None), ("b", 2), ("a", 1)]
    )
    top_df = top_rows(df, [F.desc_nulls_last("x"), "name"], 3, "place")
    assert rows(top_df) == [(1, "b", 2), (2, "c", 2), (3, "a", 1)]


@pytest.mark.parametrize("parts", [4, 5])
def test_quantiles_match_numpy_for_small_groups(spread_spark, parts):
    rng = np.random.default_rng(parts)
    groups = {f"n{size}": rng.normal(size=size) for size in range(1, 45)}
    groups |= {f"ties{size}": rng.integers(0, 3, size) for size in range(1, 25)}
    assert_quantiles_match_numpy(spread_spark, groups, parts)


def test_quantiles_stay_exact_after_sketch_compression(spread_spark):
    rng = np.random.default_rng(3)
    size = 8 * quantiles.SKETCH_ACCURACY + 3
    groups = {
        "long tail": rng.lognormal(3, 2, size),
        "hot value": np.where(rng.random(size) < 1 / 3, 0.1, rng.normal(size=size)),
        "just compressed": np.arange(quantiles.SKETCH_ACCURACY + 7),
    }
    assert_quantiles_match_numpy(spread_spark, groups, 5)


def test_raises_when_quantile_is_outside_sketch_bounds(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "SKETCH_ACCURACY", 3)
    df = spark.range(10_000).withColumn("g", F.col("id") % 2)
    with pytest.raises(Exception, match="error bound"):
        exact_quantiles(df, "g", "id", 5).collect()


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(-(10**6), 10**6), min_size=7, max_size=80, unique=True))
def test_bins_match_pandas_qcut(spark, values):
    df = make_df(spark, "x long", [(value,) for value in values])
    edges = quantile_edges(df, ["x"], 4)["x"]
    bin_by_value = collect_by_key(
        df.withColumn("bin", quantile_bin("x", edges)), "x", "bin"
    )
    assert [bin_by_value[x] for x in values] == (
        pd.qcut(values, 4, labels=False) + 1
    ).tolist()


def test_decimal_quantile_edges_are_exact_beyond_double_precision(spark):
    data = [(f"9999999999999999.{cents}", None) for cents in (10, 11)]
    edges = quantile_edges(
        make_df(spark, "x decimal(28,2), y int", data), ["x", "y"], 4
    )
    expected = [Decimal(f"9999999999999999.{digits}") for digits in (1025, 105, 1075)]
    assert edges == {"x": expected, "y": []}


def test_quantile_join_does_not_fan_out_per_edge(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    deciles_df = exact_quantiles(
        session.range(2_002).selectExpr("id % 2 AS g", "id"), "g", "id", 10
    )
    lower_values = sorted(row.lower for row in deciles_df.collect() if row.g == 0)
    assert lower_values == list(range(200, 2_000, 200))
    plan = deciles_df._jdf.queryExecution().executedPlan()
    while "Join" not in plan.nodeName():
        plan = plan.children().head()
    assert plan.metrics().apply("numOutputRows").value() == 2_002
