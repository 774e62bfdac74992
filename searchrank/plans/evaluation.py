"""Jobs that evaluate predictions against logged clicks and bookings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchrank.cluster import materialize
from searchrank.functions.labels import OUTCOMES, combined_label, relevance_label
from searchrank.operators.metrics import (
    mean_ndcg,
    ndcg_at_k,
    ndcg_random_baseline,
    r2_score,
)
from searchrank.operators.ordering import order_by_score_desc
from searchrank.operators.rates import AVERAGE_RATES
from searchrank.operators.reshape import create_local_dataframe
from searchrank.operators.sampling import group_holdout_split
from searchrank.operators.skew import skew_aware_join
from searchrank.operators.trials import (
    TRIAL_SEARCH_KEYS,
    deduplicate_predictions,
    join_trial_predictions,
)
from searchrank.plans import inputs
from searchrank.schema import ROW_KEYS
from searchrank.sources.tables import read_table


def _fill_missing_groups(
    groups_df: DataFrame, results_df: DataFrame, count_column: str = "search_count"
) -> DataFrame:
    """Left join results onto all groups; unmatched groups get a count of 0 and null metrics."""
    return groups_df.join(results_df, groups_df.columns, "left").fillna(
        {count_column: 0}
    )


def trial_ndcg(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute mean NDCG@5 for each trial (an earlier model run), ranking unscored hotels last."""
    scores_df = read_table(spark, input_dir, "trial_scores")
    joined_df = join_trial_predictions(
        inputs.load_labelled_log(spark, input_dir), scores_df
    )
    mean_ndcg_df = mean_ndcg(
        ndcg_at_k(joined_df, order_by_score_desc(), TRIAL_SEARCH_KEYS), ["trial"]
    )
    return _fill_missing_groups(scores_df.select("trial").distinct(), mean_ndcg_df)


def trial_head_to_head(
    spark: SparkSession, input_dir: str, margin: float = 1e-9
) -> DataFrame:
    """Compare every pair of trials by per-search NDCG@5 on the searches that both scored.

    The paired comparison controls for search difficulty in ``mean_diff`` and its ``std_error``. A
    trial wins a search if its NDCG is higher by more than ``margin``.
    """
    scores_df = read_table(spark, input_dir, "trial_scores")
    joined_df = join_trial_predictions(
        inputs.load_labelled_log(spark, input_dir), scores_df
    )
    ndcg_df = materialize(
        ndcg_at_k(joined_df, order_by_score_desc(), TRIAL_SEARCH_KEYS)
    )
    left_df, right_df = (
        ndcg_df.toDF(f"trial_{suffix}", "srch_id", f"ndcg_{suffix}") for suffix in "ab"
    )
    ndcg_diff = F.col("ndcg_a") - F.col("ndcg_b")
    comparison_df = (
        left_df.join(right_df, "srch_id")
        .filter("trial_a < trial_b")
        .groupBy("trial_a", "trial_b")
        .agg(
            F.count("*").alias("search_count"),
            F.avg("ndcg_a").alias("ndcg_a"),
            F.avg("ndcg_b").alias("ndcg_b"),
            F.avg(ndcg_diff).alias("mean_diff"),
            (F.stddev_samp(ndcg_diff) / F.sqrt(F.count("*"))).alias("std_error"),
            F.count_if(ndcg_diff > margin).alias("wins_a"),
            F.count_if(ndcg_diff < -margin).alias("wins_b"),
        )
    )
    # collect_set is safe here: there is one trial name per model run, regardless of log size.
    trial_pairs_df = (
        scores_df.agg(F.collect_set("trial").alias("names"))
        .selectExpr("names", "explode(names) AS trial_a")
        .selectExpr(
            "trial_a", "explode(filter(names, name -> name > trial_a)) AS trial_b"
        )
    )
    return _fill_missing_groups(trial_pairs_df, comparison_df).fillna(
        0, ["wins_a", "wins_b"]
    )


def trial_r2(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each trial's R-squared against the relevance label, on the rows it scored."""
    scores_df = read_table(spark, input_dir, "trial_scores")
    predictions_df = deduplicate_predictions(scores_df).filter("prediction IS NOT NULL")
    log_df = inputs.load_labelled_log(spark, input_dir)
    scored_df = skew_aware_join(log_df, predictions_df, ["srch_id", "prop_id"], "inner")
    return _fill_missing_groups(
        scores_df.select("trial").distinct(),
        r2_score(scored_df, ["trial"]),
        "row_count",
    )


def label_scheme_ndcg(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each trial's mean NDCG@5 under each labelling scheme."""
    schemes = {
        "booked_5": relevance_label(),
        "booked_10": relevance_label(booked_grade=10),
        "with_position": combined_label(relevance_label()),
    }
    scores_df = read_table(spark, input_dir, "trial_scores")
    log_df = read_table(spark, input_dir, "search_log").withColumns(schemes)
    unpivoted_df = join_trial_predictions(
        log_df.select(*ROW_KEYS, *schemes), scores_df
    ).unpivot([*ROW_KEYS, "trial", "prediction"], list(schemes), "scheme", "label")
    mean_ndcg_df = mean_ndcg(
        ndcg_at_k(unpivoted_df, order_by_score_desc(), [*TRIAL_SEARCH_KEYS, "scheme"]),
        ["trial", "scheme"],
    )
    trials_df = scores_df.select("trial").distinct()
    return _fill_missing_groups(
        trials_df.withColumn("scheme", F.explode(F.lit(list(schemes)))), mean_ndcg_df
    )


def random_order_ndcg(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the expected mean NDCG@5 of a random ranking, the baseline for all rankers."""
    return ndcg_random_baseline(inputs.load_labelled_log(spark, input_dir)).selectExpr(
        "count(*) AS search_count",
        "count_if(ndcg = 0) AS searches_without_gain",
        "avg(ndcg) AS random_ndcg",
    )


def rate_leakage_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure the target leakage from computing hotel rates before the train/validation split.

    Validation searches are ranked by booking rate alone: once with rates from 'all' searches,
    including the validation set, and once with rates from the 'train' searches only.
    """
    source_filters = {"all": "true", "train": "side = 'train'"}
    log_df = group_holdout_split(read_table(spark, input_dir, "search_log"))
    rate_exprs = (
        f"try_divide(100D * count_if({condition} AND {OUTCOMES['booked']}), count_if({condition})) AS {name}"
        for name, condition in source_filters.items()
    )
    rates_df = log_df.groupBy("prop_id").agg(*map(F.expr, rate_exprs))
    validation_df = log_df.filter("side = 'valid'").select(
        *ROW_KEYS, relevance_label().alias("label")
    )
    predictions_df = (
        skew_aware_join(validation_df, materialize(rates_df), ["prop_id"])
        .unpivot([*ROW_KEYS, "label"], list(source_filters), "rates_from", "prediction")
        .fillna({"prediction": AVERAGE_RATES["booked_percentage"]})
    )
    mean_ndcg_df = mean_ndcg(
        ndcg_at_k(predictions_df, order_by_score_desc(), ["rates_from", "srch_id"]),
        ["rates_from"],
    )
    return _fill_missing_groups(
        create_local_dataframe(spark, zip(source_filters), "rates_from string"),
        mean_ndcg_df,
    )
