"""Predict postcodes from coordinates with a nearest-prototype classifier.

The model is a table with one prototype per grid cell: the cell's most frequent postcode, located at the centroid
of the cell's addresses with that postcode. Each point is assigned the postcode of the nearest prototype. Unlike
a classifier with one class per postcode, the table scales with the mapped area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lpad

from streetmill.functions.geo import grid_index
from streetmill.functions.text import matches
from streetmill.learning.training import mean_over_test, log_metrics, split_train_test
from streetmill.operators.ordering import last_per_key
from streetmill.operators.proximity import nearest
from streetmill.operators.skew import salted_join
from streetmill.operators.tag_queries import has_key, pivot_tags
from streetmill.operators.ways import get_located_nodes
from streetmill.sources.scratch import (
    materialize,
    materialize_with_metrics,
    output_path,
)
from streetmill.sources.store import TableStore
from streetmill.sources.tables import Tables

POSTCODE_DIGITS = 5
CELL_DEGREES = 0.001


def build_postcode_prototypes(
    addresses: DataFrame, cell_degrees: float = CELL_DEGREES
) -> DataFrame:
    """Aggregate geolocated addresses (``postcode``, ``lat``, ``lon``) into one prototype per grid cell."""
    cell_columns = {
        "cell_y": grid_index("lat", cell_degrees),
        "cell_x": grid_index("lon", cell_degrees),
    }
    grouped = addresses.withColumns(cell_columns).groupBy(*cell_columns, "postcode")
    centroids = grouped.agg(
        count("*").alias("votes"), avg("lat").alias("lat"), avg("lon").alias("lon")
    )
    return last_per_key(centroids, list(cell_columns), ["votes", "postcode"]).select(
        "postcode", "lat", "lon", "votes"
    )


def with_predicted_postcode(places: DataFrame, prototypes: DataFrame) -> DataFrame:
    """Add a ``predicted`` postcode to geolocated places; it is null only if there are no prototypes."""
    nearest_prototypes = nearest(
        places, prototypes.withColumn("id", col("postcode").cast("bigint"))
    )
    predicted = lpad(col("nearest_id").cast("string"), POSTCODE_DIGITS, "0").alias(
        "predicted"
    )
    return salted_join(places, nearest_prototypes, ["lat", "lon"], "left").select(
        *places.columns, predicted
    )


def predict_postcodes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on address coordinates and predict a five-digit postcode for every address and amenity.

    One in five addresses is held out as the test set. The prototypes are published with their test accuracy.
    """
    tables = Tables(spark, data_dir)
    is_postcode = has_key("postcode", "addr") & matches(
        col("tag_value"), f"[0-9]{{{POSTCODE_DIGITS}}}"
    )
    tagged_nodes = pivot_tags(
        tables["nodes_tags"], actual=is_postcode, amenity=has_key("amenity")
    ).drop("amenity")
    dataset = split_train_test(
        tagged_nodes.join(get_located_nodes(tables["nodes"]), "id"),
        label="actual",
        group="id",
    )
    prototypes = materialize(
        build_postcode_prototypes(dataset.train.withColumnRenamed("actual", "postcode"))
    )
    predictions, metrics = materialize_with_metrics(
        with_predicted_postcode(dataset.rows, prototypes).select(
            "id", "split", "actual", "predicted"
        ),
        accuracy=mean_over_test("actual = predicted"),
    )
    output = output_path(spark, output, "postcode-model")
    TableStore(spark, output).commit({"prototypes": prototypes}, **metrics)
    log_metrics(output, metrics)
    return predictions
