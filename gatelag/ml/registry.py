"""Model registry: save and load the current model.

Each model is written to a new directory and published by a commit log entry that holds its metadata. Scoring jobs
therefore never read a partially written model, and a failed training run leaves the current model unchanged.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from gatelag.functions.frames import create_literal_df
from gatelag.ml.features import TARGET
from gatelag.sources.files import CommitLog

METRIC_DECIMALS = {"mae": 2, "rmse": 2, "r2": 3}


class ModelNotFound(FileNotFoundError):
    """Raised when the model directory contains no saved model."""


def model_version(spark: SparkSession, model_dir: str) -> int:
    """Return the latest model version, which increases each time a model is saved to `model_dir`."""
    return CommitLog(spark, model_dir).latest_version()
