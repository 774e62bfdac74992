"""Jobs that inspect, evaluate and refit a saved ranker."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchrank.cluster import materialize, run_together
from searchrank.models.lambdamart import (
    QUICK,
    best_so_far,
    ndcg_by_stage,
    refit_leaves,
    stopping_point,
)
from searchrank.models.trees import feature_importances
from searchrank.operators import metrics
from searchrank.operators.feature_tables import (
    assemble_features_and_label,
    build_training_table,
)
from searchrank.operators.gradients import with_lambda_gradients
from searchrank.operators.ordering import order_by_score_desc
from searchrank.operators.reshape import create_local_dataframe
from searchrank.plans import inputs
from searchrank.schema import ROW_KEYS, TIE_BREAK_COLUMNS
from searchrank.sources.output import OutputStore
from searchrank.sources.tables import read_table


def feature_importance_ranking(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank the saved ranker's features by their share of the total split gain."""
    nodes_df = read_table(spark, input_dir, "ranker_nodes")
    return feature_importances(nodes_df, read_table(spark, input_dir, "feature_names"))


def early_stopping_curve(
    spark: SparkSession, input_dir: str, patience: int = QUICK.patience
) -> DataFrame:
    """Compute the saved ranker's validation NDCG@5 after each tree and flag the stopping point."""
    ranker, split_df = run_together(
        spark,
        lambda: inputs.load_saved_ranker(spark, input_dir),
        lambda: inputs.load_split_ranking_rows(spark, input_dir),
    )
    history = ndcg_by_stage(ranker, split_df.filter("side = 'valid'"))
    stop_index = stopping_point(history, patience) or len(history) - 1
    curve = [
        (index + 1, history[index], best_index + 1, index == stop_index)
        for index, best_index in enumerate(best_so_far(history))
    ]
    schema = "tree_no int, valid_ndcg double, best_tree_no int, is_stop boolean"
    return create_local_dataframe(spark, curve, schema)


def saved_ranker_backtest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the saved ranker's monthly NDCG with the displayed order and a random baseline.

    A search belongs to the month of its earliest row, or to month 0 if all timestamps are null.
    """
    log_df = read_table(spark, input_dir, "search_log")
    ranker, training_df = run_together(
        spark,
        lambda: inputs.load_saved_ranker(spark, input_dir),
        lambda: build_training_table(log_df, keep=["date_time"]),
    )
    scored_df = ranker.transform(assemble_features_and_label(training_df))
    eval_df = materialize(
        scored_df.select(*ROW_KEYS, "date_time", "position", "label", "prediction")
    )
    month = F.expr("coalesce(month(min(date_time)), 0) AS month")
    search_dcg_df = (
        eval_df.groupBy("srch_id")
        .agg(month, metrics.expected_random_dcg().alias("random"))
        .join(
            metrics.search_dcg(eval_df, order_by_score_desc(), name="model"), "srch_id"
        )
        .join(
            metrics.search_dcg(eval_df, ["position", *TIE_BREAK_COLUMNS], name="shown"),
            "srch_id",
        )
        .join(metrics.ideal_dcg(eval_df), "srch_id", "left")
    )
    return search_dcg_df.groupBy("month").agg(
        F.count("*").alias("search_count"),
        *(
            F.avg(metrics.normalize_dcg(ranking)).alias(f"{ranking}_ndcg")
            for ranking in ("model", "shown", "random")
        ),
    )


def lambda_gradients(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the gradients and weights that the saved ranker's next tree would be fitted to."""
    ranker = inputs.load_saved_ranker(spark, input_dir)
    scored_df = ranker.transform(inputs.load_ranking_records(spark, input_dir))
    return with_lambda_gradients(materialize(scored_df.drop("features")), key="line_no")


def ranker_leaf_refit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit the saved ranker's leaf values by boosting on the ranking records with fixed splits.

    Writes the refitted ranker as ``ranker_nodes`` and returns one row per leaf.
    """
    saved_ranker, records_df = run_together(
        spark,
        lambda: inputs.load_saved_ranker(spark, input_dir),
        lambda: materialize(inputs.load_ranking_records(spark, input_dir)),
    )
    refitted_ranker, record_counts = refit_leaves(
        saved_ranker, inputs.to_ranker_rows(records_df)
    )
    OutputStore(spark, output_dir).store(
        "ranker_nodes", refitted_ranker.to_table(spark)
    )
    leaves = [
        (node.node_id, tree_no, count, node.leaf_value)
        for tree_no, (tree, counts) in enumerate(
            zip(refitted_ranker.trees, record_counts), 1
        )
        for node, count in zip(tree.nodes, counts.tolist())
        if node.is_leaf
    ]
    schema = "node_id bigint, tree_no int, record_count bigint, leaf_value double"
    return create_local_dataframe(spark, leaves, schema)
