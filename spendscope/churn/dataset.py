"""Labelled feature data, split into a hold-out set and cross-validation folds."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.churn.features import CANDIDATE_FEATURES, LABEL, FeatureEncoder
from spendscope.execution import checkpoint, run_concurrently
from spendscope.operators.ranking import rank_within_group
from spendscope.operators.vectors import repartition_for_training

TRAIN, TEST = "train", "test"

TEST_FRACTION = 0.2
NUM_FOLDS = 5
SEED = 42

# Below this size, task startup overhead dominates passes that do little work per row.
MIN_ROWS_PER_LIGHT_TASK = 12_000


def with_stratified_split(
    df: DataFrame,
    label: str = LABEL,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split`` and, for training rows, ``fold``, both stratified by label.

    Within each label, customers are ordered by a seeded hash of their id. The first ``test_share``
    are held out and the rest are assigned to folds round-robin. Split sizes are therefore exact,
    and the result is independent of row order and cluster configuration.
    """
    if not 0 < test_share < 1:
        raise ValueError(
            f"The test share must lie between 0 and 1, not at {test_share}"
        )
    hashed_df = df.withColumn("_draw", F.xxhash64(F.lit(seed), "customer_id"))
    train_idx = F.col("rank") - F.floor(F.col("group_size") * test_share + 0.5) - 1
    return rank_within_group(hashed_df, label, ["_draw", "customer_id"]).select(
        *df.columns,
        F.when(train_idx < 0, TEST).otherwise(TRAIN).alias("split"),
        F.when(train_idx >= 0, train_idx % NUM_FOLDS).cast("int").alias("fold"),
    )


@dataclass(frozen=True)
class Dataset:
    """Checkpointed ``rows`` (customer id, features, label, split, fold) and their encoder."""

    rows: DataFrame
    encoder: FeatureEncoder
    label: str
    seed: int

    @classmethod
    def build(
        cls,
        labelled_customers: DataFrame,
        label: str = LABEL,
        candidates: Sequence[str] = CANDIDATE_FEATURES,
        test_share: float = TEST_FRACTION,
        seed: int = SEED,
    ) -> Dataset:
        customers = checkpoint(labelled_customers)
        encoder, split_df, row_count = run_concurrently(
            customers.sparkSession,
            lambda: FeatureEncoder.fit(customers, candidates),
            lambda: with_stratified_split(
                customers.select("customer_id", label), label, test_share, seed
            ),
            customers.count,
        )
        encoded_df = encoder.encode(customers, "customer_id").join(
            split_df, "customer_id"
        )
        return cls(
            repartition_for_training(encoded_df, row_count), encoder, label, seed
        )

    def in_larger_tasks(self) -> Dataset:
        """Return a copy with fewer partitions, for algorithms that make many lightweight passes."""
        row_count = self.rows.count()
        df = repartition_for_training(
            self.rows, row_count, min_rows_per_task=MIN_ROWS_PER_LIGHT_TASK
        )
        return replace(self, rows=df)

    def fitting_rows(self, validation_fold: int | None = None) -> DataFrame:
        """Return the training rows, excluding ``validation_fold`` if given."""
        if validation_fold is None:
            return self.rows.filter(F.col("split") == TRAIN)
        return self.rows.filter(F.col("fold") != validation_fold)

    def held_out_rows(self, fold: int | None = None) -> DataFrame:
        """Return the test set, or the given validation fold. See also :meth:`fitting_rows`."""
        if fold is None:
            return self.rows.filter(F.col("split") == TEST)
        return self.rows.filter(F.col("fold") == fold)
