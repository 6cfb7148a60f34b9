"""Models that predict one tag of a node from its other tags."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    lit,
    log1p,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from streetmill.functions.cleaning import NAME_KEYS
from streetmill.functions.text import tokenize_words
from streetmill.learning.training import (
    Metrics,
    mean_over_test,
    publish_model,
    log_metrics,
    split_train_test,
    with_probability,
)
from streetmill.operators.sizing import spread
from streetmill.operators.skew import salted_join
from streetmill.operators.tag_queries import has_key, has_tag, pivot_tags
from streetmill.sources.scratch import (
    materialize,
    materialize_with_metrics,
    output_path,
)
from streetmill.sources.store import TableStore
from streetmill.sources.tables import Tables

NUM_ACCESS_FEATURES = 1 << 16

# Added to every node, so that nodes with no known tags fall back to the majority class.
_BIAS_TERM = ""


def _with_terms(tags: DataFrame, label_key: str) -> DataFrame:
    """Explode each tag into one row per feature ``term``: its key, its key-value pair and, for names, each word.

    To avoid label leakage, rows with ``label_key`` in any namespace produce only the bias term.
    """
    key = concat_ws(":", "tag_type", "tag_key")
    value = col("tag_value")
    tag_terms = array(concat(key, lit("=*")), concat_ws("=", key, value))
    terms = when(
        col("tag_key").isin(*NAME_KEYS), concat(tag_terms, tokenize_words(value))
    ).otherwise(tag_terms)
    feature_terms = coalesce(when(col("tag_key") != label_key, terms), array())
    return spread(tags.filter("id IS NOT NULL")).withColumn(
        "term", explode(array_append(feature_terms, _BIAS_TERM))
    )


def build_node_features(
    tags: DataFrame, label_key: str, num_features: int, **aggregates: Column
) -> DataFrame:
    """Return each node's ``terms``, hashed into ``num_features`` buckets, and the given aggregates over its tags."""
    terms = collect_set(pmod(xxhash64("term"), lit(num_features))).alias("terms")
    agg_columns = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return _with_terms(tags, label_key).groupBy("id").agg(terms, *agg_columns)


def _extract_amenity_terms(tags: DataFrame) -> DataFrame:
    return _with_terms(tags, "amenity").select("id", "term").distinct()


def _learn_term_weights(terms: DataFrame, train: DataFrame) -> DataFrame:
    """Return each term's most frequent ``amenity`` and a ``weight`` that increases with the term's purity."""
    counts = (
        salted_join(terms, train.select("id", "actual"), ["id"])
        .groupBy("term", "actual")
        .count()
    )
    top_amenity = min_by("actual", struct(-col("count"), "actual")).alias("amenity")
    # The +1 smooths purity so a term seen once is not treated as certain. Integer weights make sums order-independent.
    purity = F.max("count") / (F.sum("count") + 1)
    return counts.groupBy("term").agg(
        top_amenity, ceil(-1e6 * purity * log1p(-purity)).alias("weight")
    )


def _predict_by_weighted_vote(votes: DataFrame, terms: DataFrame) -> DataFrame:
    totals = (
        salted_join(terms, votes, ["term"])
        .groupBy("id", "amenity")
        .agg(F.sum("weight").alias("weight"))
    )
    return totals.groupBy("id").agg(
        min_by("amenity", struct(-col("weight"), "amenity")).alias("predicted")
    )


def suggest_amenities(votes: DataFrame, tags: DataFrame) -> DataFrame:
    """Return the ``predicted`` amenity of each node in ``tags``, using the ``votes`` saved by ``predict_amenity``."""
    return _predict_by_weighted_vote(votes, _extract_amenity_terms(tags))


def predict_amenity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train an amenity classifier on the other tags of named nodes, and return predictions for all named nodes.

    Each term of a node votes for one amenity. The model is the ``votes`` table, with one row per term, so it scales
    to any number of terms and amenities. Labelled nodes whose id is divisible by five are held out, and the model is
    published with its accuracy on that test set.
    """
    tags = Tables(spark, data_dir)["nodes_tags"]
    output = output_path(spark, output, "amenity-model")
    named_nodes = pivot_tags(
        tags, actual=has_key("amenity"), name=has_key("name")
    ).filter("name IS NOT NULL")
    nodes = split_train_test(named_nodes.drop("name"), label="actual", group="id")
    terms = materialize(
        _extract_amenity_terms(
            salted_join(tags, nodes.rows.select("id"), ["id"], "left_semi")
        )
    )
    votes = materialize(_learn_term_weights(terms, nodes.train))
    predictions = nodes.rows.join(
        _predict_by_weighted_vote(votes, terms), "id", "left"
    ).select("id", "split", "actual", "predicted")
    predictions, metrics = materialize_with_metrics(
        predictions, accuracy=mean_over_test("actual = predicted")
    )
    if nodes.train_count:
        TableStore(spark, output).commit({"votes": votes}, **metrics)
    log_metrics(output, metrics)
    return predictions


def _fit_access_model(
    train: DataFrame, train_count: int, num_features: int
) -> PipelineModel:
    # Without standardization, regularization keeps rare terms' coefficients near zero, so they need no filtering.
    regression = LogisticRegression(
        family="binomial",
        regParam=min(1.0, 20 / train_count),
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    stages = [
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=num_features,
            binary=True,
        ),
        regression,
    ]
    return Pipeline(stages=stages).fit(
        train.withColumn("label", col("actual").cast("double"))
    )


def predict_accessibility(model: PipelineModel, tags: DataFrame) -> DataFrame:
    """Return each node's ``probability`` of being accessible, using a model saved by ``predict_wheelchair_access``."""
    nodes = build_node_features(tags, "wheelchair", model.stages[0].getNumFeatures())
    return with_probability(model, nodes, "probability").select("id", "probability")


def predict_wheelchair_access(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    features: int = NUM_ACCESS_FEATURES,
) -> DataFrame:
    """Estimate the probability that each amenity node is wheelchair-accessible, using logistic regression on its tags.

    ``limited`` counts as not accessible. Labelled nodes whose id is divisible by five are held out, and the model is
    published with its mean squared error on that test set. Terms are hashed into ``features`` buckets.
    """
    is_accessible = when(
        has_tag("wheelchair", "no", "limited", "yes"), col("tag_value") == "yes"
    )
    node_features = build_node_features(
        Tables(spark, data_dir)["nodes_tags"],
        "wheelchair",
        features,
        actual=bool_and(is_accessible),
        is_place=bool_or(has_key("amenity")),
    )
    nodes = split_train_test(
        node_features.filter("is_place"), label="actual", group="id"
    )
    model = (
        _fit_access_model(nodes.train, nodes.train_count, features)
        if nodes.train_count
        else None
    )

    def evaluate(fitted_model: PipelineModel | None) -> tuple[DataFrame, Metrics]:
        predictions = with_probability(fitted_model, nodes.rows, "probability").select(
            "id", "split", "actual", "probability"
        )
        return materialize_with_metrics(
            predictions,
            mean_squared_error=mean_over_test("pow(probability - double(actual), 2)"),
        )

    return publish_model(
        spark, model, output_path(spark, output, "access-model"), evaluate
    )
