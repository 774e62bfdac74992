"""Per-search results that are updated incrementally as more rows of a search arrive.

State is keyed by search ID in Spark's RocksDB state store. The cost of a batch therefore scales
with the searches it updates, regardless of how late its rows are or how long the history is.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from searchrank.functions.fragments import is_finite
from searchrank.functions.labels import has_outcome, relevance_label
from searchrank.functions.relevance import TOP_K
from searchrank.operators.metrics import ndcg_at_k
from searchrank.operators.ordering import order_by_score_desc, top_k
from searchrank.operators.trials import TRIAL_SEARCH_KEYS
from searchrank.schema import (
    BIGINT,
    DOUBLE,
    INT,
    ROW_KEYS,
    STRING,
    TIE_BREAK_COLUMNS,
    build_schema,
)
from searchrank.sources.output import OutputStore
from searchrank.sources.tables import read_table_stream
from searchrank.sources.versioned import AppendTable, KeyedTable
from searchrank.streaming.batches import (
    FILES_PER_BATCH,
    process_available_batches,
    upsert_search_results,
)

_TRIAL_NDCG_SCHEMA = build_schema(
    trial=STRING, srch_id=BIGINT, row_count=BIGINT, scored_rows=BIGINT, ndcg=DOUBLE
)
# Rows with a row_id are top-five candidates; the others hold row counts. Rows with a null trial
# describe the search log itself.
_TRIAL_PARTIAL_AGG_SCHEMA = build_schema(
    trial=STRING,
    **dict.fromkeys(ROW_KEYS, BIGINT),
    label=INT,
    prediction=DOUBLE,
    rows=BIGINT
)


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def stream_search_outcomes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each search's outcome and balancing class, including late and duplicate rows."""
    output = OutputStore(spark, output_dir)
    log_df = read_table_stream(spark, input_dir, "search_log", files_per_batch)
    impressions_df = log_df.select(
        "srch_id", "row_id", "date_time", "booking_bool", "click_bool"
    )
    distinct_hotels_df = log_df.select("srch_id", "prop_id").dropDuplicates()
    totals_df = (
        _union_by_name(impressions_df, distinct_hotels_df)
        .groupBy("srch_id")
        .agg(
            F.min("date_time").alias("search_time"),
            F.count("prop_id").alias("hotel_count"),
            F.count("row_id").alias("row_count"),
            F.count_if(has_outcome("booked")).alias("bookings"),
            F.count_if(has_outcome("clicked")).alias("click_count"),
        )
        .selectExpr(
            "*",
            "CASE bookings WHEN 0 THEN 'unbooked' WHEN 1 THEN 'booked' ELSE 'multiple' END"
            " AS search_class",
        )
    )
    outcomes_table = KeyedTable(
        spark, output.path("search_outcomes"), totals_df.schema, ["srch_id"]
    )
    process_available_batches(
        totals_df, output, "search_outcomes", outcomes_table.upsert, large_state=True
    )
    return outcomes_table.read()


def _build_trial_events(log_df: DataFrame, trial_scores_df: DataFrame) -> DataFrame:
    """Union the log rows, the trials' search keys, and the log rows joined to their predictions.

    ``rows`` is 1 for a log row and for its first match in each trial.
    """
    outcomes_df = log_df.select(*ROW_KEYS, relevance_label().alias("label"))
    finite_scores_df = trial_scores_df.filter(is_finite("prediction"))
    first_scores_df = finite_scores_df.dropDuplicates([*TRIAL_SEARCH_KEYS, "prop_id"])
    # Avoid a literal: in a batch without predictions, Spark would substitute it for the values
    # stored in the join state.
    non_literal_one = F.when(~F.isnan("prediction"), 1)
    predictions_df = _union_by_name(
        finite_scores_df, first_scores_df.withColumn("rows", non_literal_one)
    )
    return _union_by_name(
        outcomes_df.withColumn("rows", F.lit(1)),
        trial_scores_df.select(*TRIAL_SEARCH_KEYS),
        outcomes_df.join(predictions_df, ["srch_id", "prop_id"]),
    )


def _max_prediction_per_row(df: DataFrame, *extra_group_cols: str) -> DataFrame:
    max_prediction = F.max("prediction").alias("prediction")
    return df.groupBy("trial", *ROW_KEYS, "label", *extra_group_cols).agg(
        max_prediction
    )


def _preaggregate_trial_events(events_df: DataFrame) -> DataFrame:
    """Reduce a batch to its row counts and the candidate rows that can affect a search's NDCG.

    The candidates are the top k by each trial's prediction, by tie-break order (which ranks
    unscored rows), and by relevance label.
    """
    impressions_df = events_df.filter("trial IS NULL").drop("rows")
    scored_df = _max_prediction_per_row(events_df.filter("prediction IS NOT NULL"))
    return _union_by_name(
        events_df.groupBy(*TRIAL_SEARCH_KEYS).agg(F.count("rows").alias("rows")),
        top_k(scored_df, TRIAL_SEARCH_KEYS, order_by_score_desc(), TOP_K),
        top_k(impressions_df, ["srch_id"], TIE_BREAK_COLUMNS, TOP_K),
        top_k(
            impressions_df.filter("label > 0"),
            ["srch_id"],
            order_by_score_desc("label"),
            TOP_K,
        ),
    )


def _has_trial(digest: Column) -> Column:
    return digest["trial"].isNotNull()


def _compute_trial_ndcg(digests: DataFrame) -> DataFrame:
    """Compute counts and NDCG per trial and search.

    ``digests`` must hold all partial aggregates of the searches it covers. Even a hot search has
    few of them, so they are shuffled once and counted with window functions.
    """
    search_window = Window.partitionBy("srch_id")
    trial_search_window = Window.partitionBy(*TRIAL_SEARCH_KEYS)
    searches_df = digests.filter("srch_id IS NOT NULL").withColumns(
        {
            "row_count": F.expr("sum(if(trial IS NULL, rows, NULL))").over(
                search_window
            ),
            "trials": F.collect_set("trial").over(search_window),
            "scored_rows": F.expr("if(trial IS NULL, NULL, rows)"),
        }
    )
    # Log rows are candidates in every trial that covers their search.
    exploded_trials = F.expr("explode(if(trial IS NULL, trials, array(trial)))")
    candidates_df = (
        searches_df.filter("row_count IS NOT NULL")
        .withColumn("trial", exploded_trials)
        .withColumn("scored_rows", F.sum("scored_rows").over(trial_search_window))
        .filter("row_id IS NOT NULL")
    )
    count_cols = "row_count", "scored_rows"
    return ndcg_at_k(
        _max_prediction_per_row(candidates_df, *count_cols),
        order_by_score_desc(),
        [*TRIAL_SEARCH_KEYS, *count_cols],
    )


def stream_trial_ndcg(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Join the prediction and outcome streams and maintain NDCG@5 per trial and search.

    Either stream may lag the other by any amount.
    """
    output = OutputStore(spark, output_dir)
    log_df = read_table_stream(spark, input_dir, "search_log", files_per_batch)
    events_df = _build_trial_events(
        log_df, read_table_stream(spark, input_dir, "trial_scores", files_per_batch)
    )
    partial_aggs_table = AppendTable(
        spark, output.path("trial_digests"), _TRIAL_PARTIAL_AGG_SCHEMA
    )
    ndcg_table = KeyedTable(
        spark, output.path("trial_ndcg"), _TRIAL_NDCG_SCHEMA, TRIAL_SEARCH_KEYS
    )

    def append_partial_aggs(batch_id: int, batch_df: DataFrame) -> None:
        partial_aggs_table.append(batch_id, _preaggregate_trial_events(batch_df))

    process_available_batches(
        events_df,
        output,
        "trial_digests",
        append_partial_aggs,
        "append",
        large_state=True,
    )
    return upsert_search_results(
        partial_aggs_table,
        ndcg_table,
        output,
        "trial_ndcg",
        _compute_trial_ndcg,
        _has_trial,
    )
