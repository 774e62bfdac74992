"""Distributed sort of wide numeric rows with reduced shuffle size.

Spark's row-based shuffle interleaves values from different columns, which compresses poorly. This
module shuffles the rows for each range partition as compressed columnar batches, then has Spark
sort them within each partition.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from searchrank.cluster import ship_package
from searchrank.operators.partitions import Batches

# Approximate number of rows a task buffers before splitting them by range.
ROWS_PER_SORT_BUFFER = 100_000

# At this sample size, range sizes vary by about 5%.
_SAMPLE_KEYS_PER_RANGE = 400

_PACKED_SCHEMA = "range_no int, size bigint, content binary"


def sample_sort_keys(keys_df: DataFrame, rows_per_range: int) -> tuple[pa.Table, int]:
    """Return a key sample sized for ``rows_per_range`` and the total row count, in one scan."""
    observation = Observation()
    observed_df = keys_df.observe(observation, F.count("*").alias("rows"))
    sample = observed_df.sample(
        min(1.0, _SAMPLE_KEYS_PER_RANGE / rows_per_range), seed=0
    ).toArrow()
    return sample, observation.get["rows"]


def compute_range_bounds(
    keys_df: DataFrame, row_count: int, num_ranges: int
) -> pa.Table:
    """Return ascending bounds that split ``row_count`` keys into ``num_ranges`` of similar size."""
    fraction = min(1.0, _SAMPLE_KEYS_PER_RANGE * num_ranges / max(row_count, 1))
    sample = _sort_table(keys_df.sample(fraction, seed=0).toArrow(), keys_df.columns)
    return (
        sample.take(np.arange(1, num_ranges) * len(sample) // num_ranges)
        if len(sample)
        else sample
    )


def sort_packed(df: DataFrame, cuts: pa.Table) -> DataFrame:
    """Sort ``df`` ascending, nulls first, by the integer columns of ``cuts``.

    The values in ``cuts`` only determine the partition boundaries.
    """
    ship_package(df.sparkSession)
    schema = to_arrow_schema(df.schema)
    packed_df = df.mapInArrow(partial(_pack_batches, schema, cuts), _PACKED_SCHEMA)
    partitioned_df = packed_df.repartitionById(len(cuts) + 1, "range_no")
    unpacked_df = partitioned_df.mapInArrow(partial(_unpack_batches, schema), df.schema)
    return unpacked_df.sortWithinPartitions(*cuts.column_names)


def _pack_batches(schema: pa.Schema, cuts: pa.Table, batches: Batches) -> Batches:
    sort_cols = cuts.column_names
    bounds = _to_comparable_keys(cuts)
    for chunk in _buffer_batches(batches):
        [sorted_batch] = (
            _sort_table(chunk.cast(schema), sort_cols).combine_chunks().to_batches()
        )
        starts = np.r_[
            0, _to_comparable_keys(sorted_batch.select(sort_cols)).searchsorted(bounds)
        ]
        sizes = np.diff(starts, append=len(sorted_batch))
        nonempty_ranges = np.flatnonzero(sizes).astype(np.int32)
        payloads = [
            sorted_batch.slice(starts[i], sizes[i]).serialize() for i in nonempty_ranges
        ]
        yield pa.record_batch(
            {
                "range_no": nonempty_ranges,
                "size": [payload.size for payload in payloads],
                "content": [
                    pa.compress(payload, "zstd", asbytes=True) for payload in payloads
                ],
            }
        )


def _unpack_batches(schema: pa.Schema, batches: Batches) -> Batches:
    for batch in batches:
        for row in batch.to_pylist():
            payload = pa.decompress(row["content"], row["size"], "zstd")
            yield pa.ipc.read_record_batch(payload, schema)


def _buffer_batches(batches: Batches) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        if (row_count := row_count + len(batch)) >= ROWS_PER_SORT_BUFFER:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _sort_table(table: pa.Table, sort_cols: Sequence[str]) -> pa.Table:
    return table.take(
        np.lexsort(_nulls_first_key_arrays(table.select(sort_cols))[::-1])
    )


def _to_comparable_keys(keys: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.rec.fromarrays(_nulls_first_key_arrays(keys))


def _nulls_first_key_arrays(keys: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    """Return each column's validity mask followed by its values, so that nulls sort first."""
    arrays = (
        array for key in keys.columns for array in (key.is_valid(), key.fill_null(0))
    )
    return [array.to_numpy(zero_copy_only=False) for array in arrays]
