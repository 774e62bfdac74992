"""Build dense NumPy summaries per partition and merge them across the cluster."""

import math
import pickle
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from searchrank.cluster import ship_package, shuffle_partitions

Summary = TypeVar("Summary")
Batches = Iterator[pa.RecordBatch]


def pack_partitions(df: DataFrame, build_fn: Callable[[Batches], object]) -> DataFrame:
    """Apply ``build_fn`` to each non-empty partition's Arrow batches and pickle it into one row."""

    def pack_partition(batches: Batches) -> Batches:
        batches = filter(len, batches)
        if (first_batch := next(batches, None)) is not None:
            yield pa.record_batch(
                {"packed": [pickle.dumps(build_fn(chain([first_batch], batches)))]}
            )

    ship_package(df.sparkSession)
    return df.mapInArrow(pack_partition, "packed binary")


def unpack(row: Row | dict) -> Any:
    return pickle.loads(row["packed"])


def aggregate_batches(
    df: DataFrame,
    map_fn: Callable[[pa.RecordBatch], Summary],
    merge_fn: Callable[[Summary, Summary], Summary],
) -> Summary | None:
    """Map each batch to a fixed-size summary and merge them, or return None if ``df`` is empty.

    Uses a tree aggregation: summaries are merged within partitions and again after a shuffle, so
    only a few are collected to the driver.
    """

    def merge_packed(batches: Batches) -> Summary:
        return reduce(
            merge_fn, (unpack(row) for batch in batches for row in batch.to_pylist())
        )

    partials_df = pack_partitions(
        df, lambda batches: reduce(merge_fn, map(map_fn, batches))
    )
    num_reducers = math.isqrt(shuffle_partitions(df.sparkSession))
    merged_rows = pack_partitions(
        partials_df.repartition(num_reducers), merge_packed
    ).collect()
    return reduce(merge_fn, map(unpack, merged_rows)) if merged_rows else None


def to_feature_major_matrix(arrays: pa.ListArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per feature."""
    values = arrays.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(values.reshape(len(arrays), -1).T)
