from __future__ import annotations

import logging
import os
from collections.abc import Iterator
from logging.handlers import BufferingHandler
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame, SparkSession

from spendscope.churn.model import ModelStore
from spendscope.plans.churn_training import churn_model_training
from spendscope.session import build_session
from tests.awkward import generate_edge_case_rows
from tests.builders import AS_OF, write_sources


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # On tiny tables, the optimizing JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # A large UTC offset and daylight saving time expose any time zone dependence.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("spendscope-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spread_spark(spark: SparkSession) -> SparkSession:
    """Return a session that mimics large-scale plans: no partition coalescing or auto-broadcast.

    It also disables ANSI mode and uses a different time zone. Neither should affect results.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.ansi.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    return session


def get_test_data_dir(scale: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows(AS_OF)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_sources(tmp_path_factory.mktemp("empty"))


class TrainingRun(NamedTuple):
    store: ModelStore
    leaderboard: DataFrame
    messages: list[str]


@pytest.fixture(scope="session")
def trained(spark, sample_dir, tmp_path_factory: pytest.TempPathFactory) -> TrainingRun:
    """Run full training once on the sample data for all tests that need a saved model."""
    store = ModelStore(spark, str(tmp_path_factory.mktemp("model")))
    logger = logging.getLogger("spendscope")
    handler = BufferingHandler(1000)
    logger.setLevel(logging.INFO)
    logger.addHandler(handler)
    leaderboard = churn_model_training(spark, sample_dir, store.path)
    logger.removeHandler(handler)
    return TrainingRun(
        store, leaderboard, [record.getMessage() for record in handler.buffer]
    )
