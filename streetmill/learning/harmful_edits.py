"""Score edits by vandalism probability to prioritize moderator review."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, exists, expr, lit, log1p, when

from streetmill.functions.geo import distance_m, is_located
from streetmill.learning.training import (
    Metrics,
    publish_model,
    split_train_test,
    with_probability,
)
from streetmill.operators.edits import is_delete
from streetmill.operators.skew import salted_join
from streetmill.sources.scratch import materialize, output_path
from streetmill.sources.tables import Tables

_NON_FEATURE_COLUMNS = ["edit_id", "uid", "changeset", "harmful"]
_RISK_INDICATORS = ("deletes", "strips_tags", "shouts", "jumps")
_MOVE_THRESHOLD_M = 100.0
# Matches two consecutive exclamation or question marks, or five consecutive capitals in text with no lowercase.
_SHOUTING_PATTERN = r"[!?]{2}|\A(?=\P{Ll}*+\z).*?\p{Lu}{5}"


def build_edit_features(edits: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build one row of numeric features per edit, including user-level and changeset-level aggregates.

    The ``harmful`` label is passed through but is not used in any feature.
    """
    features = per_edit_features = materialize(_build_per_edit_features(edits, nodes))
    for group_key in ("uid", "changeset"):
        features = _with_group_features(features, per_edit_features, group_key)
    return features


def _to_numeric_features(**features: Column) -> list[Column]:
    return [
        coalesce(value.cast("double"), lit(0.0)).alias(name)
        for name, value in features.items()
    ]


def _build_per_edit_features(edits: DataFrame, nodes: DataFrame) -> DataFrame:
    base_features = _to_numeric_features(
        deletes=is_delete(),
        creates=expr("edit_op = 'create'"),
        anonymous=expr("uid IS NULL"),
        located=is_located(),
        strips_tags=expr("edit_op = 'modify' AND array_size(tags) = 0"),
        shouts=exists("tags", lambda tag: tag["v"].rlike(_SHOUTING_PATTERN)),
        tag_count=expr("log1p(array_size(tags))"),
    )
    featurized_edits = edits.select(
        *_NON_FEATURE_COLUMNS, "id", "lat", "lon", *base_features
    ).distinct()

    stored_nodes = nodes.filter(is_located()).selectExpr(
        "id", "struct(lat, lon, uid) AS stored"
    )
    displacement_m = when(
        is_located(), distance_m("lat", "lon", "stored.lat", "stored.lon")
    )
    comparison_features = _to_numeric_features(
        moved=log1p(displacement_m),
        jumps=displacement_m > _MOVE_THRESHOLD_M,
        own_node=expr("uid = stored.uid"),
    )
    joined = salted_join(featurized_edits, stored_nodes, ["id"], "left", sized_by=edits)
    return joined.select("*", *comparison_features).drop("id", "lat", "lon", "stored")


def _with_group_features(
    features: DataFrame, per_edit_features: DataFrame, group_key: str
) -> DataFrame:
    """Add the log edit count and the rate of each risk indicator for each edit's user or changeset."""
    # Add one to the denominator to smooth the rates, so a single edit cannot produce an extreme value.
    rates = (
        expr(f"sum({indicator}) / (count(*) + 1) AS {group_key}_{indicator}")
        for indicator in _RISK_INDICATORS
    )
    group_stats = per_edit_features.groupBy(group_key).agg(
        *rates, expr(f"ln(count(*)) AS {group_key}_size")
    )
    return salted_join(
        features, group_stats, [group_key], "left", sized_by=per_edit_features
    ).fillna(0.0, group_stats.columns[1:])


def _fit_model(train: DataFrame) -> PipelineModel:
    stages = [
        VectorAssembler(
            inputCols=train.drop(*_NON_FEATURE_COLUMNS, "split").columns,
            outputCol="features",
        ),
        LogisticRegression(family="binomial", regParam=0.01, maxIter=30, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(
        train.withColumn("label", col("harmful").cast("double"))
    )


def score_edits(model: PipelineModel, edits: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute each edit's ``score`` using a model saved by ``score_harmful_edits``."""
    return with_probability(model, build_edit_features(edits, nodes), "score").select(
        "edit_id", "score"
    )


def score_harmful_edits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a harmful-edit classifier on the labeled edits and score every edit from 0 to 1.

    One in five changesets is held out in full as the test set. The model is published with its test ROC AUC.
    """
    tables = Tables(spark, data_dir)
    dataset = split_train_test(
        build_edit_features(tables["node_edits"], tables["nodes"]),
        label="harmful",
        group="changeset",
    )
    model = _fit_model(dataset.train) if dataset.train_count else None

    def evaluate(fitted_model: PipelineModel | None) -> tuple[DataFrame, Metrics]:
        scores = with_probability(fitted_model, dataset.rows, "score").select(
            "edit_id", "split", "harmful", "score"
        )
        test_scores = scores.filter("split = 'test'").selectExpr(
            "score", "double(harmful) AS label"
        )
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
        return scores, {
            "area_under_roc": (
                evaluator.evaluate(test_scores) if dataset.test_count else None
            )
        }

    return publish_model(
        spark, model, output_path(spark, output, "harm-model"), evaluate
    )
