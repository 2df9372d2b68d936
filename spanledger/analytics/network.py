"""Graph analytics with stations as nodes and observed routes as edges."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from spanledger.analytics.rides import (
    RIDE_TIME_COLUMNS,
    ROUTE_COLUMNS,
    deduplicate_trips,
    route_counts,
    filter_positive_duration_trips,
)
from spanledger.functions.text import all_not_null
from spanledger.functions.times import micros_between
from spanledger.operators.graph import (
    connected_components,
    distinct_nodes,
    shortest_paths,
)
from spanledger.operators.page_rank import page_rank
from spanledger.operators.ranking import rank_descending
from spanledger.session import materialize, materialize_counted

_EDGE_COLUMN_MAPPING = {"start_station_id": "source", "stop_station_id": "target"}


def service_areas(trips: DataFrame) -> DataFrame:
    """Group stations into connected components, each identified by its smallest station id."""
    edges = materialize(
        trips.select(*ROUTE_COLUMNS).distinct().withColumnsRenamed(_EDGE_COLUMN_MAPPING)
    )
    return connected_components(
        distinct_nodes(edges).filter(all_not_null("node")), edges
    ).select(
        col("node").alias("station_id"),
        col("component").alias("area_id"),
        col("size").alias("area_stations"),
    )


def flow_rank(trips: DataFrame) -> DataFrame:
    """Estimate each station's steady-state share of bikes using PageRank weighted by trip count."""
    edges = materialize(
        route_counts(trips).withColumnsRenamed(
            {**_EDGE_COLUMN_MAPPING, "trips": "weight"}
        )
    )
    arrivals = edges.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("trips_in")
    )
    ranked = page_rank(edges).join(arrivals, "node", "left").fillna({"trips_in": 0})
    return ranked.select(col("node").alias("station_id"), "score", "trips_in")


def hub_travel_times(trips: DataFrame, stations_per_hub: int = 100) -> DataFrame:
    """Compute shortest travel times from the busiest stations, using each route's fastest trip."""
    inter_station_trips = filter_positive_duration_trips(trips).filter(
        col("start_station_id") != col("stop_station_id")
    )
    edges = materialize(
        deduplicate_trips(inter_station_trips, *ROUTE_COLUMNS, *RIDE_TIME_COLUMNS)
        .withColumnsRenamed(_EDGE_COLUMN_MAPPING)
        .groupBy("source", "target")
        .agg(
            F.min(micros_between(*RIDE_TIME_COLUMNS)).alias("cost"),
            count("*").alias("trips"),
        )
    )
    stations, station_count = materialize_counted(
        edges.selectExpr("stack(2, source, trips, target, 0L) AS (node, departures)")
        .groupBy("node")
        .agg(F.sum("departures").alias("departures"))
    )
    ranked = rank_descending(stations, "departures", "node", "rank")
    hubs = ranked.filter(col("rank") <= ceil(station_count / stations_per_hub))
    return stations.join(shortest_paths(edges, hubs), "node", "left").select(
        col("node").alias("station_id"),
        col("hops").eqNullSafe(0).alias("is_hub"),
        (col("cost") / 1e6).alias("travel_seconds"),
        col("hops").alias("legs"),
    )
