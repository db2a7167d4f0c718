"""Segment users by which tools they use and how often."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatledger.models.profiles import build_usage_vectors, collect_tool_ids
from seatledger.operators.activity import get_active_dates
from seatledger.sources.scratch import Scratch
from seatledger.sources.tables import local_table

DEFAULT_NUM_SEGMENTS = 5

_RESULT_SCHEMA = (
    "user_id string, tools int, tool_days bigint, segment int, distance double"
)


def segment_users(
    facts: DataFrame,
    scratch: Scratch,
    num_segments: int = DEFAULT_NUM_SEGMENTS,
    seed: int = 0,
) -> DataFrame:
    """Cluster users with k-means and return each user's segment and distance to its centroid.

    The features are ``log1p`` of the active days per tool, so that using a tool at all matters
    more than the difference between heavy and very heavy usage.
    """
    by_user_tool = get_active_dates(facts).groupBy("user_id", "tool_id")
    tool_days = scratch.store(by_user_tool.agg(F.count("*").alias("days")))
    tool_ids = collect_tool_ids(tool_days)
    if not tool_ids:
        return local_table(facts.sparkSession, [], _RESULT_SCHEMA)
    users = scratch.store(build_usage_vectors(tool_days, ["user_id"], tool_ids))
    users = users.withColumn("profile", F.transform("days", lambda days: F.log1p(days)))
    users = users.withColumn("features", array_to_vector(F.col("profile")))

    kmeans = KMeans(k=num_segments, seed=seed, predictionCol="segment")
    users = kmeans.fit(users).transform(users)
    centroids = _compute_centroids(users, len(tool_ids))

    # K-means can leave a cluster empty. Reseed it with the profile farthest from its own centroid.
    for empty_segment in sorted(set(range(num_segments)) - centroids.keys()):
        outlier = users.agg(
            F.max(F.struct(_distance_to_centroid(centroids).alias("distance"), "days"))
        ).first()[0]
        if outlier["distance"] < 1e-9:
            break
        new_segment = F.when(F.col("days") == F.lit(outlier["days"]), empty_segment)
        users = users.withColumn("segment", new_segment.otherwise(F.col("segment")))
        centroids = _compute_centroids(users, len(tool_ids))

    return users.select(
        "user_id",
        F.size(F.array_remove("days", 0)).alias("tools"),
        sum(F.col("days")[i] for i in range(len(tool_ids))).alias("tool_days"),
        "segment",
        _distance_to_centroid(centroids).alias("distance"),
    )


def _compute_centroids(users: DataFrame, num_dimensions: int) -> dict[int, list[float]]:
    centroid = F.array(*(F.avg(F.col("profile")[i]) for i in range(num_dimensions)))
    return dict(users.groupBy("segment").agg(centroid).collect())


def _distance_to_centroid(centroids: dict[int, list[float]]) -> Column:
    assigned_centroid = F.coalesce(
        *(
            F.when(F.col("segment") == segment, F.lit(centroid))
            for segment, centroid in centroids.items()
        )
    )
    squared_diffs = F.zip_with(
        "profile", assigned_centroid, lambda x, y: (x - y) * (x - y)
    )
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
