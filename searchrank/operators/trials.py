"""Join the keyed predictions of model runs (trials) to logged outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchrank.cluster import materialize
from searchrank.functions.fragments import finite_or_null
from searchrank.operators.skew import skew_aware_join

TRIAL_SEARCH_KEYS = ("trial", "srch_id")


def deduplicate_predictions(trial_scores_df: DataFrame) -> DataFrame:
    """Keep the highest finite ``prediction`` per trial, search and hotel, or null if none exists."""
    max_prediction = F.expr(f"max({finite_or_null('prediction')}) AS prediction")
    return materialize(
        trial_scores_df.groupBy(*TRIAL_SEARCH_KEYS, "prop_id").agg(max_prediction)
    )


def join_trial_predictions(log_df: DataFrame, trial_scores_df: DataFrame) -> DataFrame:
    """Return all log rows of each trial's searches, with ``trial`` and a nullable ``prediction``."""
    predictions_df = deduplicate_predictions(trial_scores_df)
    trial_log_df = skew_aware_join(
        log_df,
        predictions_df.select(*TRIAL_SEARCH_KEYS).distinct(),
        ["srch_id"],
        "inner",
    )
    return materialize(
        skew_aware_join(trial_log_df, predictions_df, [*TRIAL_SEARCH_KEYS, "prop_id"])
    )
