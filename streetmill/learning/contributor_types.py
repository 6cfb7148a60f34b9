"""Cluster contributors by the volume and type of their mapping activity."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    count_distinct,
    lit,
    log1p,
)

from streetmill.plans.contributors import kind_counts
from streetmill.sources.scratch import materialize, materialize_with_count, output_path
from streetmill.sources.store import publish_table
from streetmill.sources.tables import Tables

_COUNT_COLUMNS = ("node_count", "way_count", "changeset_count")


def _with_cluster(users: DataFrame, clusters: int) -> DataFrame:
    features = array_to_vector(array(*map(log1p, _COUNT_COLUMNS)))
    # Many users have identical counts, so fit on distinct points weighted by frequency.
    points, point_count = materialize_with_count(users.groupBy(*_COUNT_COLUMNS).count())
    if point_count < 2:
        return users.withColumn("cluster", lit(0))
    model = KMeans(k=clusters, weightCol="count", seed=1, tol=0.01).fit(
        points.withColumn("features", features)
    )

    activity = [centroid.sum() for centroid in model.clusterCenters()]
    ids_by_activity = lit(
        sorted(range(len(activity)), key=lambda cluster_id: activity[cluster_id])
    )
    cluster = (array_position(ids_by_activity, col("prediction")) - 1).cast("int")
    return model.transform(users.withColumn("features", features)).select(
        *users.columns, cluster.alias("cluster")
    )


def cluster_contributors(
    spark: SparkSession, data_dir: str, output: str | None = None, clusters: int = 4
) -> DataFrame:
    """Cluster users with k-means on their log-transformed node, way and changeset counts.

    Clusters are numbered from least to most active. Their centroids and sizes are published.
    """
    per_user = (
        Tables(spark, data_dir).elements().filter("uid IS NOT NULL").groupBy("uid")
    )
    users = materialize(
        per_user.agg(
            *kind_counts(), count_distinct("changeset").alias("changeset_count")
        )
    )
    clustered_users = _with_cluster(users, clusters)

    centroid_columns = (
        avg(log1p(column)).alias(f"log_{column}") for column in _COUNT_COLUMNS
    )
    centroids = clustered_users.groupBy("cluster").agg(
        count("*").alias("users"), *centroid_columns
    )
    publish_table(centroids, output_path(spark, output, "contributor-types"), "centres")
    return clustered_users
