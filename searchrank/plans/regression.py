"""Pointwise regression models, which predict each row's relevance independently of its search."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchrank.cluster import materialize, run_together
from searchrank.models.elastic_net import ElasticNet, RegressionSummary
from searchrank.models.forest import RandomForest
from searchrank.operators.cleaning import drop_price_outliers
from searchrank.operators.metrics import r2_score
from searchrank.operators.reshape import create_local_dataframe
from searchrank.operators.sampling import assign_random_split
from searchrank.plans import inputs
from searchrank.sources.tables import read_table

# Log-spaced regularization strengths from 0.00001 to 10, and the L1 ratio used with each.
SWEEP_ALPHAS = tuple(np.logspace(-5, 1, 60).tolist())
SWEEP_L1_RATIO = 0.7


def _split_training_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    training_df, split_col = run_together(
        spark,
        lambda: inputs.load_training_rows(spark, input_dir),
        lambda: assign_random_split(
            drop_price_outliers(read_table(spark, input_dir, "search_log"))
        ),
    )
    return training_df.withColumn("side", split_col)


def _fit_and_evaluate_holdout(
    rows: DataFrame, estimator: ElasticNet | RandomForest
) -> DataFrame:
    """Fit on the 'train' rows, predict all rows, and add the R-squared on the 'test' rows."""
    model = estimator.fit(rows.filter("side = 'train'"))
    scored_df = materialize(
        model.transform(rows).select("row_id", "side", "score", "prediction")
    )
    [test_metrics] = r2_score(
        scored_df.filter("side = 'test'").withColumnRenamed("score", "label")
    ).collect()
    return scored_df.withColumn("test_r2", F.lit(test_metrics.r2).cast("double"))


def elastic_net_holdout(
    spark: SparkSession, input_dir: str, settings: ElasticNet = ElasticNet()
) -> DataFrame:
    """Fit an elastic net on 67% of the training rows and report R-squared on the rest."""
    return _fit_and_evaluate_holdout(_split_training_rows(spark, input_dir), settings)


def random_forest_holdout(
    spark: SparkSession, input_dir: str, settings: RandomForest = RandomForest()
) -> DataFrame:
    """Fit a random forest on 67% of the training rows and report R-squared on the rest."""
    return _fit_and_evaluate_holdout(_split_training_rows(spark, input_dir), settings)


def elastic_net_sweep(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sweep 60 elastic net regularization strengths and flag the best by held-out R-squared.

    A single pass computes summary statistics for both splits, regardless of the number of alphas.
    """
    rows = _split_training_rows(spark, input_dir)
    train_summary, test_summary = RegressionSummary.by_part(rows, "side = 'test'", 2)
    models = [
        ElasticNet(alpha, SWEEP_L1_RATIO).solve(train_summary) for alpha in SWEEP_ALPHAS
    ]
    test_r2 = [model.r2(test_summary) for model in models]
    best_index = None if None in test_r2 else test_r2.index(max(test_r2))
    results = [
        (
            i,
            alpha,
            train_summary.row_count,
            test_summary.row_count,
            model.r2(train_summary),
            test_r2[i],
            i == best_index,
        )
        for i, (alpha, model) in enumerate(zip(SWEEP_ALPHAS, models))
    ]
    return create_local_dataframe(
        spark,
        results,
        "step_no int, alpha double, train_rows bigint, test_rows bigint,"
        " train_r2 double, test_r2 double, is_best boolean",
    )


def elastic_net_weights(
    spark: SparkSession, input_dir: str, settings: ElasticNet = ElasticNet()
) -> DataFrame:
    """Fit the elastic net on the whole training table and list its weights by feature name."""
    model = settings.fit(inputs.load_training_rows(spark, input_dir))
    terms = [*model.weights.items(), ("intercept", model.intercept)]
    return create_local_dataframe(spark, terms, "term string, weight double")
