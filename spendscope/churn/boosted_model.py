"""Convert boosted trees to a Spark ML model for scoring, feature importances and persistence.

Spark ML accepts pretrained trees only from a saved model, so they are written in that format and
loaded back.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import Any

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import SparkSession

from spendscope.churn import boosting
from spendscope.churn.boosting import Node
from spendscope.churn.saved_models import metadata, write_part
from spendscope.execution import unique_work_dir

_MODEL_CLASS = "org.apache.spark.ml.classification.GBTClassificationModel"
_TREE_CLASS = "org.apache.spark.ml.regression.DecisionTreeRegressionModel"

_NODE = (
    "struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, "
    "rawCount: bigint, gain: double, leftChild: int, rightChild: int, split: "
    "struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


def as_spark_model(
    spark: SparkSession, trees: Sequence[Node], feature_count: int, seed: int
) -> GBTClassificationModel:
    """Build a ``GBTClassificationModel`` from the given trees."""
    model_dir = unique_work_dir(spark, "boosted-trees")
    params = {
        "impurity": "variance",
        "maxIter": len(trees),
        "maxDepth": boosting.MAX_DEPTH,
        "stepSize": boosting.STEP_SIZE,
        "maxBins": boosting.DAY_LEVEL_BINS,
        "minInfoGain": boosting.MIN_GAIN,
        "seed": seed,
    }
    write = partial(write_part, spark, model_dir)
    model_metadata = metadata(
        _MODEL_CLASS, params, numFeatures=feature_count, numTrees=len(trees)
    )
    tree_records, node_records = [], []
    for tree_id, tree in enumerate(trees):
        tree_metadata = metadata(_TREE_CLASS, {})
        weight = boosting.tree_weight(tree_id)
        tree_records.append(
            {"treeID": tree_id, "metadata": tree_metadata, "weights": weight}
        )
        node_records += [
            {"treeID": tree_id, "nodeData": node}
            for node in _tree_to_node_records(tree)
        ]
    write("metadata", [{"value": model_metadata}], "text", "value string")
    write(
        "treesMetadata",
        tree_records,
        "parquet",
        "treeID int, metadata string, weights double",
    )
    write("data", node_records, "parquet", f"treeID int, nodeData {_NODE}")
    return GBTClassificationModel.read().session(spark).load(model_dir)


def _tree_to_node_records(tree: Node) -> Iterator[dict[str, Any]]:
    nodes = tree.nodes()
    node_ids = {id(node): node_id for node_id, node in enumerate(nodes)}
    for node_id, node in enumerate(nodes):
        left_id, right_id = [node_ids[id(child)] for child in node.children] or (-1, -1)
        yield {
            "id": node_id,
            "prediction": node.prediction,
            "impurity": float(boosting.variance(node.sums)),
            "impurityStats": node.sums.tolist(),
            "rawCount": int(node.sums[0]),
            "gain": node.gain,
            "leftChild": left_id,
            "rightChild": right_id,
            "split": {
                "featureIndex": node.feature,
                "leftCategoriesOrThreshold": [node.threshold],
                "numCategories": -1,
            },
        }
