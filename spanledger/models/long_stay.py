"""Predict whether a newly parked bike will stay idle for a long time."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, exp, lit, log

from spanledger.functions.text import normalize_status, all_not_null
from spanledger.functions.times import instant
from spanledger.models.features import fit_glm, smoothed_rate
from spanledger.operators.history import with_next_event
from spanledger.operators.skew import join_summary
from spanledger.operators.timeline import NEXT
from spanledger.schemas import BIKES
from spanledger.session import materialize_observed

# A bike's or station's own long-stay rate outweighs the fleet-wide prior after this many stays.
_PRIOR_STAYS = 20
_TARGET_ENCODED_COLUMNS = ("bikeid", "station_id")


def _log_odds(key_col: str, base_rate: float) -> Column:
    """Return the leave-one-out target encoding of ``key_col`` as the log-odds of a long stay."""
    train_flag = col("trains").cast("int")
    successes = col(f"{key_col}_long") - train_flag * col("label")
    trials = col(f"{key_col}_stays") - train_flag
    rate = coalesce(
        smoothed_rate(successes, trials, base_rate, _PRIOR_STAYS), lit(base_rate)
    )
    return log(rate / (1 - rate))


def predict_long_stays(
    events: DataFrame, split_time: datetime, threshold: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Train on stays that end before ``split_time`` and score those that start at or after it.

    The model is a logistic regression on the hour, a weekend flag and the bike's and station's
    long-stay rates in training. To avoid leakage, no prediction uses data after its stay began.
    """
    start = col(BIKES.time)
    end = col(NEXT)[BIKES.time]
    stays, train_stats = materialize_observed(
        with_next_event(events, BIKES)
        .filter((normalize_status("activity_type") == "stop") & all_not_null(NEXT))
        .select(
            *_TARGET_ENCODED_COLUMNS,
            start.alias("stop_timestamp"),
            (end - start > lit(threshold)).cast("double").alias("label"),
            (end < instant(split_time)).alias("trains"),
        ),
        long=count_if(col("trains") & (col("label") == 1)),
        stays=count_if("trains"),
    )
    base_rate = (train_stats["long"] + 1) / (train_stats["stays"] + 2)

    enriched_stays = stays
    for key_col in _TARGET_ENCODED_COLUMNS:
        stay_counts = (
            stays.filter("trains")
            .groupBy(key_col)
            .agg(
                F.sum("label").alias(f"{key_col}_long"),
                count("*").alias(f"{key_col}_stays"),
            )
        )
        enriched_stays = join_summary(enriched_stays, stay_counts, [key_col], "left")

    probability = lit(base_rate)
    if 0 < train_stats["long"] < train_stats["stays"]:
        features = [
            _log_odds(key_col, base_rate) for key_col in _TARGET_ENCODED_COLUMNS
        ]
        train_df = enriched_stays.filter("trains")
        log_odds = fit_glm(
            train_df, col("label"), features, "stop_timestamp", "binomial"
        )
        probability = 1 / (1 + exp(-log_odds))
    return enriched_stays.filter(col("stop_timestamp") >= instant(split_time)).select(
        "bikeid",
        "stop_timestamp",
        col("label").cast("boolean").alias("is_long"),
        probability.alias("long_probability"),
    )
