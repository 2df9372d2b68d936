"""Cluster stations by their hourly arrival profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit

from spanledger.analytics.rides import deduplicate_trips
from spanledger.functions.text import all_not_null
from spanledger.models.features import HOURS
from spanledger.session import materialize

# K-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
_SEEDS = (0, 1, 2)


def cluster_stations(
    trips: DataFrame, num_clusters: int = 3, min_arrivals: int = 20, max_iter: int = 100
) -> DataFrame:
    """Cluster stations with at least ``min_arrivals`` by their share of arrivals per hour of day.

    K-means runs until it converges, or for at most ``max_iter`` iterations.
    """
    arrival_cols = ("stop_station_id", "stop_timestamp")
    hourly_shares = array(
        *(expr(f"count_if(hour = {hour}) / count(*)") for hour in HOURS)
    )
    profiles = materialize(
        deduplicate_trips(trips.filter(all_not_null(*arrival_cols)), *arrival_cols)
        .select(
            col("stop_station_id").alias("station_id"),
            F.hour("stop_timestamp").alias("hour"),
        )
        .groupBy("station_id")
        .agg(
            count("*").alias("arrivals"),
            array_to_vector(hourly_shares).alias("features"),
        )
        .filter(col("arrivals") >= min_arrivals)
    )
    # Spark's K-means fails if it is asked for more clusters than there are distinct points.
    num_clusters = profiles.select("features").distinct().limit(num_clusters).count()
    if num_clusters < 2:
        return profiles.select("station_id", "arrivals", lit(0).alias("cluster_no"))
    kmeans = KMeans(
        k=num_clusters, maxIter=max_iter, tol=1e-6, predictionCol="cluster_no"
    )
    models = (kmeans.setSeed(seed).fit(profiles) for seed in _SEEDS)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(profiles).drop("features")
