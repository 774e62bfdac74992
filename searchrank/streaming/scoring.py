"""Streaming feature generation and ranking of unlabelled rows, using frozen training artifacts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchrank.cluster import run_together
from searchrank.models.trees import TreeEnsemble
from searchrank.operators.feature_tables import (
    SCORING_SCHEMA,
    assemble_features_and_label,
    build_frozen_scoring_table,
)
from searchrank.operators.ordering import order_by_score_desc, top_k
from searchrank.plans.features import load_or_fit_training_artifacts
from searchrank.schema import BIGINT, DOUBLE, INT, build_schema
from searchrank.sources.output import OutputStore
from searchrank.sources.tables import read_table, read_table_stream
from searchrank.sources.versioned import AppendTable, KeyedTable
from searchrank.streaming.batches import (
    FILES_PER_BATCH,
    process_available_batches,
    upsert_search_results,
)

_TOP_HOTELS_SCHEMA = build_schema(
    srch_id=BIGINT, rank_no=INT, prop_id=BIGINT, prediction=DOUBLE
)


def _make_feature_builder(
    input_dir: str, output: OutputStore
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that builds the features for a batch.

    The first run persists the training artifacts, so later changes to the log do not affect them.
    """
    rates, statistics = load_or_fit_training_artifacts(input_dir, output)
    return lambda batch_df: build_frozen_scoring_table(batch_df, rates, statistics)


def stream_scoring_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append the model features of each incoming unlabelled row to the feature table."""
    output = OutputStore(spark, output_dir)
    build_features = _make_feature_builder(input_dir, output)
    features_table = AppendTable(spark, output.path("scoring_features"), SCORING_SCHEMA)
    process_available_batches(
        read_table_stream(spark, input_dir, "scoring_log", files_per_batch),
        output,
        "scoring_features",
        lambda batch_id, batch_df: features_table.append(
            batch_id, build_features(batch_df)
        ),
    )
    return features_table.read()


def _select_top_five_hotels(scored: DataFrame) -> DataFrame:
    max_scores_df = scored.groupBy("srch_id", "prop_id").agg(
        F.max("prediction").alias("prediction")
    )
    return top_k(max_scores_df, ["srch_id"], order_by_score_desc(ties=["prop_id"]), 5)


def stream_top5_ranking(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score incoming rows with the saved ranker and maintain the top five hotels per search.

    Hotels are ranked by their maximum prediction. Any hotel in the overall top five is therefore in
    the top five of some batch, so only each batch's top five need to be kept in state.
    """
    output = OutputStore(spark, output_dir)
    build_features, ranker = run_together(
        spark,
        lambda: _make_feature_builder(input_dir, output),
        lambda: TreeEnsemble.from_table(
            output.stage(
                "ranker_nodes", lambda: read_table(spark, input_dir, "ranker_nodes")
            )
        ),
    )
    candidates_table = AppendTable(
        spark, output.path("batch_leaders"), _TOP_HOTELS_SCHEMA
    )
    top_hotels_table = KeyedTable(
        spark, output.path("top_hotels"), _TOP_HOTELS_SCHEMA, ["srch_id", "rank_no"]
    )

    def append_candidates(batch_id: int, batch_df: DataFrame) -> None:
        candidates_table.append(
            batch_id,
            _select_top_five_hotels(
                ranker.transform(assemble_features_and_label(build_features(batch_df)))
            ),
        )

    stream_df = read_table_stream(spark, input_dir, "scoring_log", files_per_batch)
    process_available_batches(stream_df, output, "batch_leaders", append_candidates)
    return upsert_search_results(
        candidates_table,
        top_hotels_table,
        output,
        "top_hotels",
        _select_top_five_hotels,
    )
