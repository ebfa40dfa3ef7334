"""Segment visits with k-means clustering on spend, party size, duration and time of day."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import minutes_open
from tillhouse.functions.measures import TOTAL_TYPE
from tillhouse.model.inputs import read_receipts
from tillhouse.storage.scratch import materialize

# These features are skewed, so they are log-transformed before clustering.
_SIZE_FEATURES = ("total_net_amount", "guest_qty", "line_count", "minutes")


def cluster_visits(receipts: DataFrame, segments: int = 6, seed: int = 1) -> DataFrame:
    """Assign each paid, closed receipt to the ``segment`` with the nearest centroid in standardised feature space."""
    visits = materialize(
        receipts.filter(
            "total_net_amount > 0 AND guest_qty >= 0 AND closed_at >= opened_at"
        ).select(
            "receipt_id",
            F.col("total_net_amount").cast(TOTAL_TYPE),
            "guest_qty",
            "line_count",
            minutes_open().alias("minutes"),
            F.hour("opened_at").alias("opening_hour"),
        )
    )
    features = [F.col("opening_hour"), *map(F.log1p, _SIZE_FEATURES)]
    stats = visits.agg(
        *(F.struct(F.avg(x), F.stddev_pop(x), F.min(x) < F.max(x)) for x in features)
    ).first()
    scaled_features = [
        (x - mean) / stddev
        for x, (mean, stddev, has_variance) in zip(features, stats)
        if has_variance
    ]
    if not scaled_features:
        return visits.withColumn("segment", F.lit(0))
    vectors = visits.withColumn("features", array_to_vector(F.array(*scaled_features)))
    model = KMeans(
        k=segments, seed=seed, tol=0.02, maxIter=100, predictionCol="segment"
    ).fit(vectors)
    return model.transform(vectors).drop("features")


def segment_receipts(
    spark: SparkSession, source_dir: str, segments: int = 6
) -> DataFrame:
    """Cluster receipts into visit segments by spend, party size, duration and time of day."""
    receipts = read_receipts(
        spark, source_dir, "opened_at", "closed_at", "guest_qty", "net_amount"
    )
    return cluster_visits(receipts, segments)
