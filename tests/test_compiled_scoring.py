"""Spark's generated scoring code stays within the JVM's method size limit for JIT compilation."""

import re

import numpy as np
import pytest

from spendscope.churn.classifiers import LOGISTIC, Classifier
from spendscope.churn.features import FeatureEncoder
from spendscope.churn.model import ChurnModel
from spendscope.churn.saved_models import as_logistic_model
from spendscope.plans import tables
from spendscope.plans.portfolio import Portfolio
from spendscope.sources.versioned import VersionedTable
from spendscope.streaming.jobs import ChurnScores
from tests.builders import AS_OF, customer, transaction, write_sources

# HotSpot does not JIT-compile methods whose bytecode exceeds this size.
MAX_COMPILED_BYTES = 8_000


@pytest.fixture(scope="module")
def source_dir(tmp_path_factory):
    return write_sources(
        tmp_path_factory.mktemp("source"),
        card_transactions=[transaction(n, age=9 * n, amount=7 * n) for n in range(12)],
        customer_master=map(customer, range(14)),
    )


@pytest.fixture(scope="module")
def customers(spark, source_dir):
    return tables.customers_enhanced(spark, source_dir)


@pytest.fixture(scope="module")
def model(spark, customers):
    encoder = FeatureEncoder.fit(customers)
    zero_weight_model = as_logistic_model(
        spark, np.zeros(1 + len(encoder.features)), {}
    )
    return ChurnModel(
        encoder, Classifier(LOGISTIC, zero_weight_model, encoder.features)
    )


def get_max_method_size(explain_output: str) -> int:
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", explain_output)))


def test_batch_scoring_codegen_is_within_jit_limit(model, customers, capsys):
    model.score(customers).explain("codegen")
    assert 0 < get_max_method_size(capsys.readouterr().out) <= MAX_COMPILED_BYTES


def test_streaming_scoring_codegen_is_within_jit_limit(
    spark, source_dir, model, tmp_path, monkeypatch, capsys
):
    original_append = VersionedTable.append

    def explain_and_append(table, scores_df, **metadata):
        # An adaptive plan exposes its generated code only after execution.
        scores_df.collect()
        scores_df.explain("codegen")
        original_append(table, scores_df, **metadata)

    monkeypatch.setattr(VersionedTable, "append", explain_and_append)
    portfolio = Portfolio(spark, source_dir)
    landing_dir = str(tmp_path / "landing")
    portfolio.customer_master.write.parquet(landing_dir)
    job = ChurnScores(
        spark, str(tmp_path / "output"), model, portfolio.card_transactions, AS_OF
    )
    assert job.catch_up(job.arrivals(landing_dir)).count() == 14
    assert 0 < get_max_method_size(capsys.readouterr().out) <= MAX_COMPILED_BYTES
