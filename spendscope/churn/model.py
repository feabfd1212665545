"""Trained churn model, including its feature encoder, and model persistence."""

from __future__ import annotations

import posixpath
import uuid
from dataclasses import asdict, dataclass, field
from decimal import Decimal
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.churn.classifiers import MODEL_TYPES, Classifier
from spendscope.churn.features import FeatureEncoder
from spendscope.churn.risk import RISK_BANDS
from spendscope.errors import ModelNotTrainedError
from spendscope.operators.labels import create_small_dataframe
from spendscope.operators.vectors import ScalingStats
from spendscope.schemas import BOOLEAN, DOUBLE, INT, TEXT, struct
from spendscope.sources.versioned import VersionLog

TOP_FEATURES = 10

_IMPORTANCE_SCHEMA = struct(
    feature=TEXT, model=TEXT, importance=DOUBLE, importance_rank=INT, in_top_ten=BOOLEAN
)


@dataclass(frozen=True)
class ChurnModel:
    """A feature encoder, the classifier fitted on its output, and the evaluation metrics."""

    encoder: FeatureEncoder
    classifier: Classifier
    metrics: dict[str, Any] = field(default_factory=dict)

    def score(self, customers: DataFrame) -> DataFrame:
        """Add ``has_unseen_value``, ``churn_probability`` and ``churn_risk`` to enhanced customers.

        Nothing is refitted, so a customer's score does not depend on the rest of the batch.
        """
        # Preserve the input columns in a struct, since some features reuse their source's name.
        input_struct = F.struct(*customers.columns).alias("customer")
        features_df = self.encoder.encode(customers, input_struct, "has_unseen_value")
        return self.classifier.predict(features_df).select(
            "customer.*",
            "has_unseen_value",
            "churn_probability",
            RISK_BANDS.label("churn_probability").alias("churn_risk"),
        )

    def feature_importance(self) -> DataFrame:
        """Rank features by importance, breaking ties by name, and flag the top ten."""
        ranked = sorted(
            self.classifier.importances().items(), key=lambda item: (-item[1], item[0])
        )
        rows = [
            {
                "feature": feature,
                "model": self.classifier.name,
                "importance": importance,
                "importance_rank": rank,
                "in_top_ten": rank <= TOP_FEATURES,
            }
            for rank, (feature, importance) in enumerate(ranked, 1)
        ]
        return create_small_dataframe(
            self.encoder.code_book.sparkSession, rows, _IMPORTANCE_SCHEMA
        )


class ModelStore:
    """Versioned, directory-backed storage for the churn model.

    Each model is written to a new subdirectory and committed atomically, so scoring jobs never
    load a partially written model and a failed save leaves the previous version active.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._log = VersionLog(spark, path, "_models")

    def has_model(self) -> bool:
        return self._log.latest()[0] > 0

    def save(self, model: ChurnModel) -> None:
        """Save the classifier, scaling stats, category codes, spend edges, features and metrics."""
        classifier = model.classifier
        encoder = model.encoder
        model_dir = f"model-{uuid.uuid4().hex}"
        classifier.model.save(posixpath.join(self.path, model_dir, "classifier"))
        encoder.code_book.write.parquet(
            posixpath.join(self.path, model_dir, "code_book")
        )
        manifest = {
            "folder": model_dir,
            "classifier": classifier.name,
            "features": encoder.features,
            "spend_edges": [str(edge) for edge in encoder.spend_edges],
            "scaling": classifier.scaling and asdict(classifier.scaling),
            "metrics": model.metrics,
        }
        self._log.append(manifest)

    def load(self) -> ChurnModel:
        """Load the latest model version.

        Raises:
            ModelNotTrainedError: if no model has been saved.
        """
        version, manifest = self._log.latest()
        if not version:
            raise ModelNotTrainedError(
                f"No churn model is stored at {self.path}; train one first"
            )
        model_dir = posixpath.join(self.path, manifest["folder"])
        name = manifest["classifier"]
        features = manifest["features"]
        encoder = FeatureEncoder(
            features,
            [Decimal(edge) for edge in manifest["spend_edges"]],
            self.spark.read.parquet(posixpath.join(model_dir, "code_book")),
        )
        classifier = Classifier(
            name,
            MODEL_TYPES[name].load(posixpath.join(model_dir, "classifier")),
            features,
            manifest["scaling"] and ScalingStats(**manifest["scaling"]),
        )
        return ChurnModel(encoder, classifier, manifest["metrics"])
