"""Customer segmentation by booking behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    get,
    lit,
    log,
    stddev_pop,
)

from covercount.functions.calendar import iso_weekday, lead_days
from covercount.report.visitors import successful
from covercount.storage.scratch import materialize


def compute_booking_features(reservations: DataFrame) -> DataFrame:
    """Compute each guest's booking count, mean party size, mean lead time and weekend share."""
    bookings = successful(reservations, "user_id", "reservation_date", "created_at")
    return (
        bookings.where(col("party_size") > 0)
        .groupBy("user_id")
        .agg(
            count("*").alias("bookings"),
            avg("party_size").alias("mean_party_size"),
            avg(lead_days()).alias("mean_lead_days"),
            avg((iso_weekday("reservation_date") >= 6).cast("int")).alias(
                "weekend_share"
            ),
        )
    )


def segment_customers(
    reservations: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return the output of ``compute_booking_features`` with a k-means ``segment``.

    Segments are numbered by increasing booking frequency. Features are standardised to mean 0 and
    variance 1. The booking count is log-transformed first so that an agency account does not form
    its own segment.
    """
    booking_features = materialize(compute_booking_features(reservations))
    averages = map(col, ("mean_party_size", "mean_lead_days", "weekend_share"))
    feature_cols = [log("bookings"), *averages]
    means, stddevs = booking_features.agg(
        array(*map(avg, feature_cols)), array(*map(stddev_pop, feature_cols))
    ).first()
    scaled_cols = [
        coalesce((feature - mean) / stddev, lit(0.0))
        for feature, mean, stddev in zip(feature_cols, means, stddevs)
        if stddev
    ]
    if not scaled_cols:
        return booking_features.withColumn("segment", lit(0))

    points = booking_features.withColumn("features", array(*scaled_cols))
    # The block solver fails when there are fewer distinct points than segments.
    model = KMeans(k=num_segments, seed=seed, maxIter=30, tol=0.01, solver="row").fit(
        points
    )
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    segment = get(segment_ids, col("prediction"))
    return model.transform(points).select(
        *booking_features.columns, segment.alias("segment")
    )
