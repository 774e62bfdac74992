"""Compute per-hotel booking and click rates and join them to log rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchrank.cluster import materialize
from searchrank.functions.labels import has_outcome
from searchrank.operators.cleaning import fill_constant
from searchrank.operators.skew import (
    LOOKUP_BROADCAST_BYTES,
    can_broadcast,
    select_hot_lookup_rows,
    skew_aware_join,
)
from searchrank.schema import BIGINT, DOUBLE, build_schema

COUNTS = ("impressions", "bookings", "click_count")

# Percentages for an average hotel, used as defaults when a hotel has no rate of its own.
AVERAGE_RATES = {"booked_percentage": 1.92, "clicked_percentage": 2.74}

RATES_SCHEMA = build_schema(
    prop_id=BIGINT, booked_percentage=DOUBLE, clicked_percentage=DOUBLE
)


def aggregate_outcome_counts(log_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count impressions, bookings and clicks by ``keys``. Also supports streaming DataFrames."""
    return log_df.groupBy(*keys).agg(
        F.count("*").alias("impressions"),
        F.count_if(has_outcome("booked")).alias("bookings"),
        F.count_if(has_outcome("clicked")).alias("click_count"),
    )


def add_rate_percentages(counts_df: DataFrame) -> DataFrame:
    return counts_df.selectExpr(
        "*",
        "100D * bookings / impressions AS booked_percentage",
        "100D * click_count / impressions AS clicked_percentage",
    )


def compute_hotel_rates(log_df: DataFrame, count_cols: Sequence[str] = ()) -> DataFrame:
    """Return each hotel's booked and clicked percentages (0 if no events) and ``count_cols``."""
    return add_rate_percentages(aggregate_outcome_counts(log_df, ["prop_id"])).drop(
        *set(COUNTS).difference(count_cols)
    )


def join_rate_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    default_rates: Mapping[str, float] = AVERAGE_RATES,
    salt_cols: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Left-join the rates in ``lookup_df`` to ``df``. Unmatched hotels get ``default_rates``."""
    joined_df = skew_aware_join(
        df,
        lookup_df,
        ["prop_id"],
        "left",
        salt_cols,
        LOOKUP_BROADCAST_BYTES,
        hashed=True,
    )
    return fill_constant(joined_df, default_rates)


def join_hotel_rates(
    log_df: DataFrame, eventless: Mapping[str, float] = AVERAGE_RATES
) -> DataFrame:
    """Add hotel rates computed from ``log_df``, replacing rates of 0 with those in ``eventless``.

    If the full lookup is too large to broadcast, the hotels with the most impressions are still
    broadcast. They account for most of the rows, so only the remaining rows are shuffled.
    """
    hotel_stats_df = materialize(
        compute_hotel_rates(log_df, ["impressions"]).replace(0.0, None, list(eventless))
    )
    rates_df = hotel_stats_df.drop("impressions")
    if not can_broadcast(rates_df, LOOKUP_BROADCAST_BYTES):
        hot_rates_df = select_hot_lookup_rows(
            hotel_stats_df, "impressions", LOOKUP_BROADCAST_BYTES
        )
        if can_broadcast(hot_rates_df, LOOKUP_BROADCAST_BYTES):
            matched_df = fill_constant(
                log_df.join(F.broadcast(hot_rates_df), "prop_id"), eventless
            )
            unmatched_df = log_df.join(
                F.broadcast(hot_rates_df), "prop_id", "left_anti"
            )
            return matched_df.unionByName(
                join_rate_lookup(unmatched_df, rates_df, eventless)
            )
    return join_rate_lookup(log_df, rates_df, eventless)
