"""Test that results are unchanged when a task fails midway and its retry reorders the rows."""

import numpy as np
import pytest
from pyspark import TaskContext

from searchrank.operators.ordering import (
    order_by_score_desc,
    number_rows,
    number_runs,
    rank_within_group,
)
from searchrank.operators.profiling import column_stats, correlations
from searchrank.operators.sampling import group_holdout_split, sample_exact
from searchrank.sources.output import OutputStore
from tests.support import assert_same_rows

OPERATORS = {
    "number_rows": lambda df: number_rows(df, ["prediction", "row_id"], "place"),
    "number_runs": lambda df: number_runs(df.orderBy("row_id"), "srch_id", "run_no"),
    "rank_within_group": lambda df: rank_within_group(
        df, ["srch_id"], order_by_score_desc()
    ),
    "group_holdout_split": group_holdout_split,
    "sample_exact": lambda df: sample_exact(df, "row_id", 1234, seed=1),
    "column_stats": lambda df: column_stats(df, df.columns),
    "correlations": lambda df: correlations(df, df.columns),
    "store": lambda df: OutputStore(df.sparkSession).store("rows", df),
}


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_task_retry_does_not_change_results(spark, as_if_large, tmp_path, operator):
    def reorder_rows_and_fail_once(batches):
        task_context = TaskContext.get()
        for batch_index, batch in enumerate(batches):
            if (
                task_context.partitionId(),
                task_context.attemptNumber(),
                batch_index,
            ) == (1, 0, 3):
                (tmp_path / "failed").touch()
                raise OSError("failed on purpose")
            yield batch.take(np.random.default_rng().permutation(len(batch)))

    df = spark.range(0, 3000, numPartitions=4).selectExpr(
        "id AS row_id",
        "if(id BETWEEN 1000 AND 2000, 0, id DIV 7) AS srch_id",
        "id % 5 AS prop_id",
        "double(id % 13) AS prediction",
    )
    assert_same_rows(
        operator(df.mapInArrow(reorder_rows_and_fail_once, df.schema)), operator(df)
    )
    assert (tmp_path / "failed").exists()
