"""Row numbering, run numbering and ranking without moving a whole table or hot key to one task."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchrank.cluster import materialize
from searchrank.operators.skew import find_hot_keys
from searchrank.schema import TIE_BREAK_COLUMNS

SortOrder = Sequence[Column | str]

_RANGE, _PLACE = "_range", "_place"


def order_by_score_desc(
    score_col: str = "prediction", ties: Sequence[str] = TIE_BREAK_COLUMNS
) -> SortOrder:
    """Return a sort order of ``score_col`` descending with nulls last, then ``ties`` ascending."""
    return [F.desc_nulls_last(score_col), *ties]


def number_rows(df: DataFrame, order_by: SortOrder, output_col: str) -> DataFrame:
    """Sort ``df`` by ``order_by``, which must have no ties, and add 1-based row numbers.

    A distributed sort range-partitions the rows and each partition numbers its own. The local
    numbers are checkpointed so that task retries cannot change them, then made global by adding a
    per-partition offset.
    """
    partitioned_df = materialize(
        df.orderBy(*order_by).withColumns(
            {
                _RANGE: F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = partitioned_df.groupBy(_RANGE).agg(
        F.min(output_col), F.count("*")
    )
    offsets, total_rows = {}, 0
    for partition_id, first_id, row_count in sorted(partition_stats.collect()):
        offsets[partition_id] = total_rows + 1 - first_id
        total_rows += row_count
    return _add_offsets(partitioned_df, output_col, offsets)


def number_runs(sorted_df: DataFrame, key_col: str, output_col: str) -> DataFrame:
    """Assign a 1-based number to each run of consecutive rows with the same non-null ``key_col``.

    The input must already be sorted with ``orderBy``, and its order is preserved. A run may span
    multiple partitions.
    """

    def number_partition_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        last_key, last_run = None, 0
        for batch in filter(len, batches):
            keys = batch.column(key_col).to_numpy(zero_copy_only=False)
            is_run_start = np.r_[keys[0] != last_key, keys[1:] != keys[:-1]]
            run_numbers = last_run + np.cumsum(is_run_start, dtype=np.int64)
            last_key, last_run = keys[-1], run_numbers[-1]
            yield batch.append_column(output_col, pa.array(run_numbers))

    schema = sorted_df.withColumn(output_col, F.lit(None).cast("bigint")).schema
    local_runs_df = sorted_df.mapInArrow(number_partition_runs, schema)
    partitioned_df = materialize(
        local_runs_df.withColumn(_RANGE, F.spark_partition_id())
    )
    partition_stats = partitioned_df.groupBy(_RANGE).agg(
        F.max(output_col), F.min_by(key_col, output_col), F.max_by(key_col, output_col)
    )
    offsets, total_runs, prev_key = {}, 0, None
    for partition_id, run_count, first_key, last_key in sorted(
        partition_stats.collect()
    ):
        offsets[partition_id] = total_runs - 1 if first_key == prev_key else total_runs
        total_runs = offsets[partition_id] + run_count
        prev_key = last_key
    return _add_offsets(partitioned_df, output_col, offsets)


def sort_and_rank(
    df: DataFrame, key_col: str, order_by: SortOrder, output_col: str = "rank_no"
) -> DataFrame:
    """Sort ``df`` by a non-null ``key_col``, then ``order_by``, and add 1-based ranks per key.

    A single shuffle produces both the ranks and the output file order. A key may span multiple
    partitions.
    """

    def rank_partition_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        last_key, last_rank = None, 0
        for batch in filter(len, batches):
            keys = batch.column(key_col).to_numpy(zero_copy_only=False)
            positions = np.arange(len(batch))
            is_group_start = np.r_[keys[0] != last_key, keys[1:] != keys[:-1]]
            ranks = (
                positions
                + 1
                - np.maximum.accumulate(np.where(is_group_start, positions, -last_rank))
            )
            last_key, last_rank = keys[-1], ranks[-1]
            yield batch.append_column(output_col, pa.array(ranks))

    schema = df.withColumn(output_col, F.lit(None).cast("bigint")).schema
    local_ranks_df = df.orderBy(key_col, *order_by).mapInArrow(
        rank_partition_rows, schema
    )
    position_cols = {
        _RANGE: F.spark_partition_id(),
        _PLACE: F.monotonically_increasing_id(),
    }
    partitioned_df = materialize(local_ranks_df.withColumns(position_cols))
    boundary_aggs = (
        F.min(_PLACE),
        F.min(key_col),
        F.max(key_col),
        F.max_by(output_col, _PLACE),
    )
    partition_stats = sorted(
        partitioned_df.groupBy(_RANGE).agg(*boundary_aggs).collect()
    )
    first_positions = {}
    rank_offsets = {}
    prev_key = None
    prev_key_count = 0
    for partition_id, first_position, first_key, last_key, last_rank in partition_stats:
        first_positions[partition_id] = first_position
        rank_offsets[partition_id] = prev_key_count if first_key == prev_key else 0
        prev_key, prev_key_count = last_key, last_rank + (
            prev_key_count if last_key == prev_key else 0
        )
    in_first_group = (
        F.col(output_col) == F.col(_PLACE) - _lookup_range_offset(first_positions) + 1
    )
    rank = F.col(output_col) + F.when(
        in_first_group, _lookup_range_offset(rank_offsets)
    ).otherwise(0)
    return partitioned_df.withColumn(output_col, rank.cast("int")).drop(_RANGE, _PLACE)


def _lookup_range_offset(offsets: Mapping[int, int]) -> Column:
    literals = ", ".join(
        f"{offsets.get(i, 0)}L" for i in range(max(offsets, default=0) + 1)
    )
    return F.expr(f"array({literals})[{_RANGE}]")


def _add_offsets(
    partitioned_df: DataFrame, column: str, offsets: Mapping[int, int]
) -> DataFrame:
    return partitioned_df.withColumn(
        column, F.col(column) + _lookup_range_offset(offsets)
    ).drop(_RANGE)


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    k: int,
    output_col: str = "rank_no",
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ranks.

    Spark applies the limit in every task before the shuffle, so hot groups are truncated map-side.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(output_col, rank).filter(F.col(output_col) <= k)


def rank_within_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    output_col: str = "rank_no",
) -> DataFrame:
    """Add 1-based ranks by ``order_by`` within each group. The group columns must not be null.

    Regular groups are ranked with a window function. Hot groups use a distributed sort instead.
    """
    hot_keys = find_hot_keys(df, group_cols)
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    regular_df = df.filter(~hot_keys.matches()).withColumn(output_col, rank)
    if not hot_keys:
        return regular_df
    hot_df = number_rows(
        df.filter(hot_keys.matches()), [*group_cols, *order_by], _PLACE
    )
    # Safe to broadcast: one row per hot group, and the partition count bounds the number of those.
    group_starts_df = F.broadcast(
        hot_df.groupBy(*group_cols).agg(F.min(_PLACE).alias(output_col))
    )
    rank = (F.col(_PLACE) - F.col(output_col) + 1).cast("int")
    return regular_df.unionByName(
        hot_df.join(group_starts_df, list(group_cols))
        .withColumn(output_col, rank)
        .drop(_PLACE)
    )
