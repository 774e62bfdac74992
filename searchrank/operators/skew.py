"""Hot key detection and a skew-aware join that salts hot keys.

Search logs are skewed on both of their keys: a sponsored hotel appears in most searches, and a
crawler's search can have arbitrarily many rows.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from searchrank.cluster import shuffle_partitions
from searchrank.functions.fragments import quoted

# A key with fewer rows than this is never worth splitting, regardless of its share of the table.
MIN_HOT_ROWS = 2_000

# A lookup up to this size is worth holding in memory to avoid shuffling or sorting the log.
LOOKUP_BROADCAST_BYTES = 64 << 20

_SALT_COLUMN = "_salt"
_SALT_BUCKETS_PER_PARTITION = 8
_BYTES_PER_VALUE = 8
_HASH_ROW_OVERHEAD_BYTES = 24


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the hot keys and their ``shares`` of the rows. Falsy if there are no hot keys."""

    columns: tuple[str, ...]
    hashes: tuple[int, ...]
    shares: tuple[float, ...]

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def matches(self) -> Column:
        return F.xxhash64(*self.columns).isin(*self.hashes) if self else F.lit(False)

    def salts(self, num_buckets: int) -> Column:
        """Return each key's salt count, so no salted key exceeds ``1 / num_buckets`` of all rows."""
        map_entries = ", ".join(
            f"{key_hash}L, {math.ceil(share * num_buckets)}"
            for key_hash, share in zip(self.hashes, self.shares)
        )
        salt_count = (
            F.expr(f"map({map_entries})")[F.xxhash64(*self.columns)]
            if self
            else F.lit(1)
        )
        return F.when(self.matches(), salt_count).otherwise(1)


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> HotKeys:
    """Find the keys whose row count exceeds half the average partition size.

    There are fewer than ``2 * num_partitions`` such keys, regardless of table size.
    """
    max_hot_keys = 2 * (num_partitions or shuffle_partitions(rows.sparkSession))
    top_key_counts = (
        rows.groupBy(F.xxhash64(*keys))
        .count()
        .filter(f"count > {MIN_HOT_ROWS}")
        .orderBy(F.desc("count"))
        .take(max_hot_keys)
    )
    total_rows = rows.count() if top_key_counts else 0
    shares = {
        key_hash: count / total_rows
        for key_hash, count in top_key_counts
        if count > total_rows / max_hot_keys
    }
    return HotKeys(tuple(keys), tuple(shares), tuple(shares.values()))


def _estimate_hash_table_bytes(table: DataFrame) -> float:
    """Scan ``table`` to estimate its size as a hash table; infinite if it has nested columns."""
    fields = table.schema.fields
    if not all(isinstance(field.dataType, AtomicType) for field in fields):
        return math.inf
    row_size_exprs = [
        f"{_HASH_ROW_OVERHEAD_BYTES + _BYTES_PER_VALUE * len(fields)}L"
    ] + [
        f"coalesce(octet_length({quoted(field.name)}), 0)"
        for field in fields
        if isinstance(field.dataType, StringType | BinaryType)
    ]
    [(size_bytes,)] = table.selectExpr(
        f"coalesce(sum({' + '.join(row_size_exprs)}), 0)"
    ).collect()
    return size_bytes


def can_broadcast(table: DataFrame, allowance: int = 0) -> bool:
    """Return whether the measured size of ``table`` is within the session's broadcast threshold.

    A larger ``allowance``, in bytes, overrides the threshold unless broadcasting is disabled.
    """
    threshold = _parse_byte_size(
        table.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    )
    return threshold > 0 and _estimate_hash_table_bytes(table) <= max(
        threshold, allowance
    )


def select_hot_lookup_rows(
    lookup: DataFrame, weight_col: str, allowance: int
) -> DataFrame:
    """Select the highest-weight rows that fit in about ``allowance`` bytes, minus ``weight_col``.

    The weights are row counts from another table, so there are few distinct values to collect:
    under 1,500 for a table of a million rows.
    """
    weight_counts = sorted(lookup.groupBy(weight_col).count().collect(), reverse=True)
    row_budget = (
        allowance
        * sum(count for _, count in weight_counts)
        / max(_estimate_hash_table_bytes(lookup.drop(weight_col)), 1)
    )
    for weight, count in weight_counts:
        if (row_budget := row_budget - count) < 0:
            return lookup.filter(F.col(weight_col) > weight).drop(weight_col)
    return lookup.drop(weight_col)


def _parse_byte_size(setting: str) -> int:
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(amount) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def skew_aware_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] = ("row_id",),
    allowance: int = 0,
    hashed: bool = False,
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a ``lookup`` with few rows per key.

    A small enough lookup is broadcast, so ``rows`` is not shuffled. Otherwise both sides are
    shuffled: each hot key is salted by a hash of ``spread_by``, with a salt count proportional to
    its row count. Only the hot keys' lookup rows are replicated, at most ten copies per partition
    in total. Join key types must match on both sides. The lookup is read twice, so materialize it
    if it is expensive to compute. See :func:`can_broadcast` for ``allowance``.

    If ``hashed`` is set, a lookup that is not broadcast uses a shuffle hash join, with enough
    partitions for each task's build side to fit in memory. ``rows`` is then streamed without
    sorting or spilling, which suits wide rows.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be joined as {how!r}")
    if can_broadcast(lookup, allowance):
        return rows.join(F.broadcast(lookup), list(keys), how)
    join_fn = _shuffle_hash_join if hashed else DataFrame.join
    hot_keys = find_hot_keys(rows, keys)
    if not hot_keys:
        return join_fn(rows, lookup, list(keys), how)
    if any(rows.schema[key].dataType != lookup.schema[key].dataType for key in keys):
        raise TypeError(
            f"the types of {', '.join(keys)} differ between rows and lookup"
        )
    salt_count = hot_keys.salts(
        _SALT_BUCKETS_PER_PARTITION * shuffle_partitions(rows.sparkSession)
    )
    salted_df = rows.withColumn(_SALT_COLUMN, F.pmod(F.hash(*spread_by), salt_count))
    replicated_df = lookup.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return join_fn(salted_df, replicated_df, [*keys, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )


def _shuffle_hash_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    lookup_bytes = _estimate_hash_table_bytes(lookup)
    if math.isinf(lookup_bytes):
        return rows.join(lookup, keys, how)
    num_partitions = math.ceil(lookup_bytes / LOOKUP_BROADCAST_BYTES)
    if num_partitions > shuffle_partitions(rows.sparkSession):
        rows, lookup = (df.repartition(num_partitions, *keys) for df in (rows, lookup))
    return rows.join(lookup.hint("shuffle_hash"), keys, how)
