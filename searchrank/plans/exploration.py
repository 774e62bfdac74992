"""Exploratory analysis of the log: search lookups, class balance, position bias, distributions."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchrank.functions.labels import OUTCOMES, has_outcome
from searchrank.operators import profiling
from searchrank.operators.feature_tables import with_history_diffs
from searchrank.operators.quantiles import quantiles
from searchrank.operators.rates import (
    AVERAGE_RATES,
    aggregate_outcome_counts,
    add_rate_percentages,
)
from searchrank.plans import inputs
from searchrank.sources.tables import read_table

# Rating, party size, price and distance columns to summarize with box plots.
BOX_PLOT_COLUMNS = (
    "prop_starrating",
    "prop_review_score",
    "prop_location_score1",
    "prop_location_score2",
    "srch_adults_count",
    "srch_children_count",
    "srch_room_count",
    "prop_log_historical_price",
    "price_usd",
    "orig_destination_distance",
)

# One bin for each value of the click flag, separated by an empty bin.
CLICK_BIN_EDGES = (0, 0.45, 0.55, 1)

# Each range just covers the sentinel value for a missing difference, so it falls in the last bin.
DIFF_BIN_EDGES = {
    "starrating_diff": profiling.equal_width_edges(0, 6, bins=6),
    "usd_diff": profiling.equal_width_edges(0, 1.2, bins=12),
}


def log_preview(spark: SparkSession, input_dir: str, rows: int = 5) -> DataFrame:
    """Return the first rows of the log in file order."""
    return read_table(spark, input_dir, "search_log").orderBy("row_id").limit(rows)


def search_lookup(
    spark: SparkSession, input_dir: str, srch_id: int | None = None
) -> DataFrame:
    """Return all rows for one search, defaulting to the highest ``srch_id``."""
    log_df = read_table(spark, input_dir, "search_log")
    if srch_id is None:
        [(srch_id,)] = log_df.agg(F.max("srch_id")).collect()
    return log_df.filter(F.col("srch_id") == srch_id)


def outcome_cohort(spark: SparkSession, input_dir: str, outcome: str) -> DataFrame:
    """Filter the log by outcome: 'booked', 'unbooked', 'clicked', 'unclicked' or 'clicked_only'."""
    return read_table(spark, input_dir, "search_log").filter(has_outcome(outcome))


def clicked_not_booked(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the log rows where the hotel was clicked but not booked."""
    return outcome_cohort(spark, input_dir, "clicked_only")


def class_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count rows per value of the booking and click flags to show class imbalance."""
    log_df = read_table(spark, input_dir, "search_log")
    counts_df = profiling.value_counts(log_df, ["booking_bool", "click_bool"])
    return counts_df.toDF("flag", "flag_value", "row_count")


def search_outcome_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count rows, bookings and clicks per search."""
    counts_df = aggregate_outcome_counts(
        read_table(spark, input_dir, "search_log"), ["srch_id"]
    )
    return counts_df.withColumnRenamed("impressions", "row_count")


def search_outcome_distribution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count searches by number of bookings and, separately, by number of clicks."""
    event_counts_df = search_outcome_counts(spark, input_dir).selectExpr(
        "bookings AS booking", "click_count AS click"
    )
    distribution_df = profiling.value_counts(event_counts_df, event_counts_df.columns)
    return distribution_df.toDF("outcome", "event_count", "search_count")


def position_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count bookings and clicks at each position on the results page."""
    log_df = read_table(spark, input_dir, "search_log")
    return aggregate_outcome_counts(log_df, ["position"]).drop("impressions")


def position_bias(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare booking and click rates per position between randomly and normally ordered results.

    Random ordering makes position independent of the hotel, which isolates the position effect.
    """
    log_df = read_table(spark, input_dir, "search_log")
    flagged_df = log_df.selectExpr("*", "random_bool <=> 1 AS is_random")
    rates_df = add_rate_percentages(
        aggregate_outcome_counts(flagged_df, ["is_random", "position"])
    )
    return rates_df.drop("bookings", "click_count")


def boxplot_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts for ``BOX_PLOT_COLUMNS``."""
    log_df = read_table(spark, input_dir, "search_log")
    quartiles = quantiles(log_df, dict.fromkeys(BOX_PLOT_COLUMNS, profiling.QUARTILES))
    return profiling.box_plot_stats(log_df, quartiles)


def correlation_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Correlate every pair of numeric log columns on the rows where both have a value."""
    log_df = read_table(spark, input_dir, "search_log")
    return profiling.correlations(
        log_df, log_df.drop("row_id", "srch_id", "date_time").columns
    )


def price_histogram(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute a histogram of displayed prices with ten equal-width bins from 0 to 500."""
    log_df = read_table(spark, input_dir, "search_log")
    return profiling.histogram(
        log_df, "price_usd", profiling.equal_width_edges(0, 500)
    ).drop("cohort")


def click_histogram(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute a histogram of clicked and unclicked rows, with an empty bin between the two."""
    cohorts = {name: OUTCOMES[name] for name in ("clicked", "unclicked")}
    log_df = read_table(spark, input_dir, "search_log")
    return profiling.histogram(log_df, "click_bool", CLICK_BIN_EDGES, cohorts)


def gap_histograms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute histograms of star rating and price differences from the visitor's history.

    Booked and clicked-only hotels are counted as separate cohorts.
    """
    cohorts = {name: OUTCOMES[name] for name in ("booked", "clicked_only")}
    log_df = read_table(spark, input_dir, "search_log")
    diffs_df = with_history_diffs(
        log_df.filter(has_outcome("booked") | has_outcome("clicked"))
    )
    # Round so that floating-point error cannot push a value on a bin edge into the lower bin.
    rounded_df = diffs_df.withColumns(
        {measure: F.round(measure, 9) for measure in DIFF_BIN_EDGES}
    )
    histograms = (
        profiling.histogram(rounded_df, measure, edges, cohorts).selectExpr(
            "cohort", f"'{measure}' AS measure", "bin_no", "low_edge", "row_count"
        )
        for measure, edges in DIFF_BIN_EDGES.items()
    )
    return reduce(DataFrame.unionByName, histograms)


def hotel_rate_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the quartiles, minimum and maximum of per-hotel booked and clicked percentages."""
    return profiling.column_stats(
        inputs.load_hotel_rates(spark, input_dir), list(AVERAGE_RATES)
    )


def hotel_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag whether each hotel in the unlabelled log was seen in training."""
    labelled_df = read_table(spark, input_dir, "search_log")
    return profiling.item_overlap(
        labelled_df, read_table(spark, input_dir, "scoring_log")
    )
