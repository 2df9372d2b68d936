"""Test that models beat baselines on held-out data and handle edge-case or empty training sets."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, make_dt_interval, pmod, xxhash64

from spanledger.functions.times import instant
from spanledger.models.departures import forecast_departures
from spanledger.models.destination import predict_destinations
from spanledger.models.faults import rank_faulty_bikes
from spanledger.models.long_stay import predict_long_stays
from spanledger.queries import predictions
from spanledger.queries.predictions import STAY_SPLIT, TRIP_SPLIT
from spanledger.queries.staging_sql import NEXT_EVENT
from spanledger.sources.datasets import read_table
from tests.scenes import make_staging_df, station
from tests.support import assert_same_rows, connect_duckdb, rows_of


@pytest.fixture(scope="module")
def trips(data_dir):
    return (
        pd.read_parquet(f"{data_dir}/bike_trips.parquet")
        .drop_duplicates("trip_id")
        .set_index("trip_id")
    )


def split_train_test(trips):
    return (
        trips[trips.start_timestamp < TRIP_SPLIT],
        trips[trips.start_timestamp >= TRIP_SPLIT],
    )


def get_most_frequent_destinations(trips):
    return trips.groupby("start_station_id").stop_station_id.agg(
        lambda stops: stops.mode().min()
    )


def test_ride_duration_beats_median_baseline(spark, data_dir, trips):
    with_duration = trips.assign(
        seconds=(trips.stop_timestamp - trips.start_timestamp).dt.total_seconds()
    )
    train, test = split_train_test(with_duration[with_duration.seconds > 0])
    result = (
        predictions.predict_ride_duration(spark, data_dir)
        .toPandas()
        .set_index("trip_id")
    )
    assert result.actual_seconds.to_dict() == pytest.approx(test.seconds.to_dict())
    error = (
        np.log(result.predicted_seconds / result.actual_seconds)
        .abs()
        .mean(skipna=False)
    )
    assert error < 0.7 * np.log(train.seconds.median() / test.seconds).abs().mean()


def test_ride_destination_beats_most_frequent_baseline(spark, data_dir, trips):
    train, test = split_train_test(trips.dropna(subset="start_station_id"))
    baseline = get_most_frequent_destinations(train)
    result = predictions.predict_ride_destination(spark, data_dir).toPandas()
    assert sorted(result.trip_id) == sorted(test.index)
    assert result.predicted_station_id.isin(train.stop_station_id.dropna()).all()
    correct_count = (result.predicted_station_id == result.actual_station_id).sum()
    assert (
        correct_count
        > 1.2 * (test.start_station_id.map(baseline) == test.stop_station_id).sum()
    )


def test_departure_forecast_beats_station_mean_baseline(spark, data_dir, trips):
    train, test = split_train_test(trips.dropna(subset="start_station_id"))
    result = (
        predictions.forecast_station_departures(spark, data_dir).toArrow().to_pandas()
    )
    assert result.groupby("station_id").hour_start.nunique().to_dict() == dict.fromkeys(
        train.start_station_id, 168
    )
    actual = (
        test.groupby(["start_station_id", test.start_timestamp.dt.floor("h")])
        .size()
        .to_dict()
    )
    assert list(result.actual_departures) == [
        actual.get(key, 0) for key in zip(result.station_id, result.hour_start)
    ]
    recent_trips = train[train.start_timestamp >= TRIP_SPLIT - timedelta(21)]
    baseline = result.station_id.map(
        recent_trips.start_station_id.value_counts() / (21 * 24)
    ).fillna(0)
    assert (result.forecast_departures >= 0).all()
    assert (
        (result.forecast_departures - result.actual_departures) ** 2
    ).sum() < 0.95 * ((baseline - result.actual_departures) ** 2).sum()


def test_predicts_most_frequent_destination_when_hour_is_uninformative(
    spark, data_dir, trips
):
    hour = pmod(xxhash64("trip_id"), lit(24)).cast("int")
    midnight = col("start_timestamp").cast("date").cast("timestamp_ntz")
    randomized_df = read_table(spark, data_dir, "bike_trips").withColumn(
        "start_timestamp", midnight + make_dt_interval(hours=hour)
    )
    train, test = split_train_test(trips.dropna(subset="start_station_id"))
    predicted = (
        predict_destinations(randomized_df, TRIP_SPLIT).toPandas().set_index("trip_id")
    )
    expected = test.start_station_id.map(get_most_frequent_destinations(train)).dropna()
    assert (predicted.predicted_station_id[expected.index] == expected).all()


def test_forecast_is_robust_to_one_off_spike(spark, data_dir):
    trips_df = read_table(spark, data_dir, "bike_trips")
    spike_df = trips_df.withColumns(
        {
            "trip_id": -col("trip_id") - 1,
            "start_timestamp": instant(datetime(2024, 4, 10, 12)),
        }
    )
    baseline_total, total_with_spike = (
        forecast_departures(df, TRIP_SPLIT).agg(F.sum("forecast_departures")).first()[0]
        for df in (trips_df, trips_df.union(spike_df))
    )
    assert total_with_spike == pytest.approx(baseline_total, rel=0.02)


def test_long_stays_get_higher_probabilities(spark, data_dir):
    result = predictions.predict_long_stay(spark, data_dir).toArrow()
    stays_sql = f"""
        SELECT bikeid, activity_timestamp AS stop_timestamp,
            next_timestamp > activity_timestamp + INTERVAL 6 HOUR AS is_long
        FROM ({NEXT_EVENT}) NATURAL JOIN staged_events
        WHERE lower(trim(activity_type)) = 'stop' AND next_timestamp IS NOT NULL
            AND activity_timestamp >= TIMESTAMP '{STAY_SPLIT}'"""
    assert_same_rows(
        result.drop("long_probability"), connect_duckdb(data_dir), stays_sql
    )
    rows = result.to_pandas()
    long_count = rows.is_long.sum()
    short_count = (~rows.is_long).sum()
    roc_auc = (
        rows.long_probability.rank()[rows.is_long].sum()
        - long_count * (long_count + 1) / 2
    ) / (long_count * short_count)
    assert rows.long_probability.between(0, 1).all()
    assert roc_auc > 0.7


def test_long_stay_prediction_has_no_leakage_from_future_events(spark, data_dir):
    events_df = read_table(spark, data_dir, "staged_events")
    truncated_df = events_df.where(
        col("activity_timestamp").cast("date") < "2024-03-01"
    )
    full_probs, truncated_probs = (
        {row[:2]: row[3] for row in rows_of(predict_long_stays(df, STAY_SPLIT))}
        for df in (events_df, truncated_df)
    )
    assert truncated_probs and truncated_probs == pytest.approx(
        {stay: full_probs[stay] for stay in truncated_probs}
    )


def test_station_clusters_have_low_within_cluster_variance(spark, data_dir, trips):
    arrivals = pd.crosstab(trips.stop_station_id, trips.stop_timestamp.dt.hour)
    arrivals = arrivals[arrivals.sum(axis=1) >= 20]
    result = (
        predictions.cluster_station_profiles(spark, data_dir)
        .toPandas()
        .set_index("station_id")
        .sort_index()
    )
    assert result.arrivals.to_dict() == arrivals.sum(axis=1).to_dict()
    profiles = arrivals.div(arrivals.sum(axis=1), axis=0).to_numpy()
    clusters = result.cluster_no.to_numpy()
    assert set(clusters) == {0, 1, 2}
    centroids = np.array(
        [profiles[clusters == cluster_no].mean(axis=0) for cluster_no in range(3)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == clusters).all()
    assert (
        distances.min(axis=1).sum()
        < 0.8 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


def test_shared_id_and_faulty_bike_have_highest_fault_scores(spark, data_dir):
    # Simulate a faulty bike that every rider returns within seconds.
    start_times = [datetime(2024, 2, 1) + timedelta(hours=hours) for hours in range(60)]
    faulty_bike_events = [
        (-1, t + timedelta(seconds=s), activity_type, *station(1))
        for t in start_times
        for s, activity_type in ((0, "start"), (20, "stop"))
    ]
    events_df = read_table(spark, data_dir, "staged_events")
    shared_id = (
        events_df.groupBy("bikeid").count().orderBy(desc("count")).first().bikeid
    )
    history_df = read_table(spark, data_dir, "bike_history")
    ranked = (
        rank_faulty_bikes(
            history_df, events_df.union(make_staging_df(spark, faulty_bike_events))
        )
        .toPandas()
        .sort_values("fault_rank")
    )
    assert list(ranked.fault_rank) == list(range(1, len(ranked) + 1))
    assert ranked.score.is_monotonic_decreasing
    assert dict(zip(ranked.bikeid[:2], ranked.main_symptom)) == {
        -1: "aborted_rides",
        shared_id: "jumps",
    }
    assert ranked.is_suspect.mean() < 0.15


@pytest.mark.parametrize(
    "split", [datetime(2024, 1, 22), datetime(1900, 1, 1)], ids=["odd", "none"]
)
@pytest.mark.parametrize(
    "model",
    [
        predictions.predict_ride_duration,
        predictions.forecast_station_departures,
        predictions.predict_long_stay,
    ],
    ids=lambda model: model.__name__,
)
def test_predictions_are_finite_with_edge_case_or_empty_training_data(
    spark, odd_dir, model, split
):
    assert all(0 <= row[-1] < np.inf for row in rows_of(model(spark, odd_dir, split)))


def test_destination_cluster_and_fault_models_handle_edge_cases(spark, odd_dir):
    destinations_df = predictions.predict_ride_destination(
        spark, odd_dir, datetime(1900, 1, 1)
    )
    assert {row[-1] for row in rows_of(destinations_df)} == {None}
    clusters_df = predictions.cluster_station_profiles(spark, odd_dir)
    assert {row[-1] for row in rows_of(clusters_df)} <= {0, 1, 2}
    scores_df = predictions.detect_faulty_bikes(spark, odd_dir).select("score")
    assert all(0 <= score < np.inf for (score,) in rows_of(scores_df))
