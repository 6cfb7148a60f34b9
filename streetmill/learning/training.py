"""Shared training utilities: train/test splitting and publishing models with their test metrics."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from streetmill.errors import StreetmillError
from streetmill.sources.scratch import materialize_with_metrics
from streetmill.sources.versions import latest_version, new_version

log = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5

Metrics = dict[str, float | None]


@dataclass(frozen=True)
class DatasetSplit:
    """Materialized ``rows`` whose ``split`` column is ``train``, ``test`` or ``unlabelled``."""

    rows: DataFrame
    train_count: int
    test_count: int

    @property
    def train(self) -> DataFrame:
        return self.rows.filter("split = 'train'")


def split_train_test(df: DataFrame, label: str, group: str) -> DatasetSplit:
    """Hold out labelled rows whose ``group`` value is divisible by five, so the test set is the same on every run."""
    split = when(col(label).isNull(), "unlabelled").when(
        col(group) % HOLDOUT_MODULUS == 0, "test"
    )
    split_df, counts = materialize_with_metrics(
        df.withColumn("split", split.otherwise("train")),
        train_count=expr("count_if(split = 'train')"),
        test_count=expr("count_if(split = 'test')"),
    )
    return DatasetSplit(split_df, **counts)


def mean_over_test(expression: str) -> Column:
    return expr(f"avg(if(split = 'test', double({expression}), NULL))")


def with_probability(
    model: PipelineModel | None, df: DataFrame, output_col: str
) -> DataFrame:
    """Add a binary classifier's positive-class probability as ``output_col``, or 0.5 if there is no model."""
    if model is None:
        return df.withColumn(output_col, lit(0.5))
    return model.transform(df).withColumn(output_col, vector_to_array("probability")[1])


def log_metrics(subject: str, metrics: Metrics) -> None:
    log.info("%s, on the test rows: %s", subject, metrics)


def publish_model(
    spark: SparkSession,
    model: PipelineModel | None,
    output: str,
    evaluate: Callable[[PipelineModel | None], tuple[DataFrame, Metrics]],
) -> DataFrame:
    """Save a model, score it with ``evaluate``, and publish it with the resulting metrics.

    Returns the predictions. If there was no training data, any previously published model is left in place.
    """
    if model is None:
        log.warning("there are no train rows, so no model is saved to %s", output)
        return evaluate(None)[0]
    with new_version(spark, output) as version:
        model.save(f"{version.folder}/model")
        # A training summary references the session, which cannot be serialized to tasks. Reloading drops the summary.
        if any(getattr(stage, "hasSummary", False) for stage in model.stages):
            model = PipelineModel.load(f"{version.folder}/model")
        predictions, metrics = evaluate(model)
        version.notes.update(metrics)
    log_metrics(output, metrics)
    return predictions


def load_model(spark: SparkSession, output: str) -> PipelineModel:
    """Load the latest model published under ``output``."""
    version = latest_version(spark, output)
    if version is None:
        raise StreetmillError(f"no model has been published under {output}")
    return PipelineModel.load(f"{version.folder}/model")
