"""Write models in Spark ML's persistence format, its only way to import a pre-trained model."""

from __future__ import annotations

import json
import posixpath
import uuid
from typing import Any

import numpy as np
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.linalg import DenseMatrix, DenseVector, MatrixUDT, VectorUDT
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from spendscope.execution import unique_work_dir
from spendscope.schemas import BOOLEAN, INT, struct

_LOGISTIC_CLASS = "org.apache.spark.ml.classification.LogisticRegressionModel"
_FORMAT_VERSION = "4.1.0"

_LOGISTIC_DATA_SCHEMA = struct(
    numClasses=INT,
    numFeatures=INT,
    interceptVector=VectorUDT(),
    coefficientMatrix=MatrixUDT(),
    isMultinomial=BOOLEAN,
)


def as_logistic_model(
    spark: SparkSession, weights: np.ndarray, params: dict[str, Any]
) -> LogisticRegressionModel:
    """Build a Spark ML logistic regression model from ``weights``, with the intercept first."""
    model_dir = unique_work_dir(spark, "logistic")
    num_features = len(weights) - 1
    data_row = {
        "numClasses": 2,
        "numFeatures": num_features,
        "interceptVector": DenseVector(weights[:1]),
        "coefficientMatrix": DenseMatrix(
            1, num_features, weights[1:], isTransposed=True
        ),
        "isMultinomial": False,
    }
    metadata_row = {"value": metadata(_LOGISTIC_CLASS, params)}
    write_part(spark, model_dir, "metadata", [metadata_row], "text", "value string")
    write_part(spark, model_dir, "data", [data_row], "parquet", _LOGISTIC_DATA_SCHEMA)
    return LogisticRegressionModel.read().session(spark).load(model_dir)


def metadata(class_name: str, params: dict[str, Any], **extras: int) -> str:
    header = {
        "class": class_name,
        "uid": uuid.uuid4().hex,
        "sparkVersion": _FORMAT_VERSION,
    }
    return json.dumps(
        dict(header, timestamp=0, paramMap=params, defaultParamMap={}, **extras)
    )


def write_part(
    spark: SparkSession,
    folder: str,
    part: str,
    rows: list[dict],
    kind: str,
    schema: StructType | str,
) -> None:
    df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 1), schema)
    df.write.save(posixpath.join(folder, part), kind)
