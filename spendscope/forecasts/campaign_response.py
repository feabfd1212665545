"""Campaign response model, trained on earlier campaigns and tested on the latest quarter."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.churn.classifiers import BINARY_LABEL_METADATA
from spendscope.churn.dataset import TEST, TRAIN
from spendscope.execution import checkpoint
from spendscope.functions.numbers import finite_or_zero
from spendscope.operators.marketing import with_event_window_spend
from spendscope.periods import TRAILING_DAYS, add_months

PLANNED = "planned"
TEST_MONTHS = 3
RECENT_DAYS = 90

# With feature hashing, new channels and campaign types need no lookup table and cannot increase
# the model size.
NUM_HASH_FEATURES = 4096
REG_PARAM = 1e-3


def score_campaign_responses(
    contacts: DataFrame,
    customer_master: DataFrame,
    transactions: DataFrame,
    as_of: date,
) -> DataFrame:
    """Predict ``response_probability`` for each known customer in each campaign with a start date.

    Campaigns starting after the as-of date form the ``planned`` split, those in the preceding three
    months form ``test``, and a logistic regression is trained on the rest. Spend features stop at
    the day before the campaign starts. If the training set is empty, every probability is 0.5.
    """
    start = F.col("start_date")
    split = F.when(start > as_of, PLANNED).when(
        start > add_months(as_of, -TEST_MONTHS), TEST
    )
    offers = (
        contacts.dropna(subset=["campaign_id", "customer_id", "start_date"])
        .groupBy("campaign_id", "customer_id")
        .agg(
            F.min("start_date").alias("start_date"),
            F.bool_or(F.col("response_flag").eqNullSafe(1))
            .cast("int")
            .alias("responded"),
            *(F.min(name).alias(name) for name in ("channel", "campaign_type")),
        )
    )
    windows = {"prior_spend": (-TRAILING_DAYS, -1), "recent_spend": (-RECENT_DAYS, -1)}
    engagement = customer_master.select("customer_id", "digital_engagement_score")
    input_df = checkpoint(
        with_event_window_spend(
            checkpoint(offers), "start_date", transactions, **windows
        )
        .join(engagement, "customer_id")
        .withColumn("split", split.otherwise(TRAIN))
    )
    key_cols = ["campaign_id", "customer_id", "start_date", "split"]
    return _predict(input_df).select(
        *key_cols, "responded", "prior_spend", "response_probability"
    )


def _predict(df: DataFrame) -> DataFrame:
    def log_spend(col_name: str) -> Column:
        return F.log1p(F.greatest(F.col(col_name).cast("double"), F.lit(0.0)))

    numeric_features = {
        "log_prior_spend": log_spend("prior_spend"),
        "log_recent_spend": log_spend("recent_spend"),
        "has_spent": (F.col("prior_spend") > 0).cast("double"),
        "engagement": F.tanh(finite_or_zero("digital_engagement_score") / 200),
        "lacks_engagement": F.isnull("digital_engagement_score").cast("double"),
    }
    hasher = FeatureHasher(
        numFeatures=NUM_HASH_FEATURES,
        inputCols=[*numeric_features, "channel", "campaign_type"],
        outputCol="features",
    )
    features_df = hasher.transform(df.withColumns(numeric_features))
    train_df = features_df.filter(F.col("split") == TRAIN).select(
        "features",
        F.col("responded")
        .cast("double")
        .alias("label", metadata=BINARY_LABEL_METADATA),
    )
    if train_df.isEmpty():
        return df.withColumn("response_probability", F.lit(0.5))
    predictions = (
        LogisticRegression(regParam=REG_PARAM).fit(train_df).transform(features_df)
    )
    return predictions.withColumn(
        "response_probability", vector_to_array(F.col("probability"))[1]
    )
