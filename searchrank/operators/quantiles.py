"""Exact quantiles of many columns at once, without sorting or shuffling their values.

Spark's exact ``percentile`` collects all distinct values of a column in one task. Here each pass
only computes histogram bin counts. The first pass uses logarithmic bins, so the value range need
not be known. Later passes subdivide only the bins that contain a target rank, until the value at
that rank is known. Two passes are typical. The number of bins is bounded by the binning scheme,
regardless of the row count.
"""

from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchrank.operators.reshape import unpivot_finite_values, create_local_dataframe

_BINS_PER_DOUBLING = 64
_MIN_SUBDIVISIONS, _MAX_SUBDIVISIONS = 16, 4096
_BINS_PER_PASS = 2**18

_BIN_DTYPE = np.dtype([("low", np.float64), ("high", np.float64), ("count", np.int64)])


class Quantiles(NamedTuple):
    """A column's finite value count and quantiles. The quantiles are all None if the count is 0."""

    value_count: int
    values: list[float | None]


class _Histogram:
    """One column's disjoint bins in ascending order, and the target ranks to resolve."""

    def __init__(self, bins: np.ndarray, probabilities: Sequence[float]):
        self.cells = np.sort(bins, order="low")
        self.size = int(bins["count"].sum())
        self.places = np.asarray(probabilities, dtype=float) * (self.size - 1)
        self.ranks = np.array(
            [np.floor(self.places), np.ceil(self.places)], dtype=np.int64
        )

    def _locate(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bin containing each target rank and the rank's 0-based offset within it."""
        cumulative_counts = np.cumsum(self.cells["count"])
        bin_indices = np.searchsorted(cumulative_counts, self.ranks, side="right")
        return (
            self.cells[bin_indices],
            self.ranks - (cumulative_counts - self.cells["count"])[bin_indices],
        )

    def open_cells(self, rank_error: float) -> np.ndarray:
        """Return the unresolved bins, where a target value is neither the bin's min nor its max."""
        if not self.size:
            return self.cells
        bins, offsets = self._locate()
        is_interior = (
            (offsets > 0) & (offsets < bins["count"] - 1) & (bins["low"] < bins["high"])
        )
        return np.unique(bins[is_interior & (bins["count"] > rank_error * self.size)])

    def replace(self, coarse_bins: np.ndarray, refined_bins: np.ndarray) -> None:
        unchanged_bins = self.cells[~np.isin(self.cells["low"], coarse_bins["low"])]
        self.cells = np.sort(
            np.concatenate([unchanged_bins, refined_bins]), order="low"
        )

    def quantiles(self) -> Quantiles:
        if not self.size:
            return Quantiles(0, [None] * len(self.places))
        bins, offsets = self._locate()
        lower, upper = np.where(offsets == 0, bins["low"], bins["high"])
        values = lower + (upper - lower) * (self.places - self.ranks[0])
        return Quantiles(self.size, values.tolist())


def _count_bins(
    values_df: DataFrame, bin_exprs: Sequence[str], num_columns: int
) -> list[np.ndarray]:
    """Count the values in each bin defined by ``bin_exprs``, returning one array per column."""
    bin_counts = (
        values_df.groupBy("column_no", *map(F.expr, bin_exprs))
        .agg(
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
            F.expr("count(*) AS count"),
        )
        .select("column_no", *_BIN_DTYPE.names)
        .toArrow()
    )
    bins = np.empty(bin_counts.num_rows, _BIN_DTYPE)
    for name in _BIN_DTYPE.names:
        bins[name] = bin_counts[name].to_numpy()
    column_no = bin_counts["column_no"].to_numpy()
    return [bins[column_no == i] for i in range(num_columns)]


def _subdivide_bins(
    values_df: DataFrame, bins_by_column: Collection[np.ndarray]
) -> list[np.ndarray]:
    """Split each column's given bins into equal-width sub-bins and recount their values."""
    bounds = [
        (i, low, high)
        for i, bins in enumerate(bins_by_column)
        for low, high, _ in bins.tolist()
    ]
    num_subdivisions = np.clip(
        _BINS_PER_PASS // len(bounds), _MIN_SUBDIVISIONS, _MAX_SUBDIVISIONS
    )
    # Safe to broadcast: at most two bins per requested quantile.
    bounds_df = F.broadcast(
        create_local_dataframe(
            values_df.sparkSession, bounds, "column_no int, start double, stop double"
        )
    )
    in_range_df = values_df.join(bounds_df, "column_no").filter(
        "value BETWEEN start AND stop"
    )
    bin_exprs = [
        "start",
        f"floor((value - start) / (stop - start) * {num_subdivisions})",
    ]
    return _count_bins(in_range_df, bin_exprs, len(bins_by_column))


def quantiles(
    df: DataFrame, probabilities: Mapping[str, Sequence[float]], rank_error: float = 0.0
) -> dict[str, Quantiles]:
    """Compute the requested quantiles of each column's finite values.

    Quantile ``p`` of ``n`` values is linearly interpolated at position ``p * (n - 1)``. A positive
    ``rank_error`` saves passes by accepting values up to ``rank_error * n`` ranks off. In both
    cases the result is independent of row order and partitioning.
    """
    if not all(
        0 <= p <= 1 for column_probs in probabilities.values() for p in column_probs
    ):
        raise ValueError("probabilities must lie between 0 and 1")
    columns = list(probabilities)
    bin_exprs = ["value > 0", f"floor(log2(abs(value)) * {_BINS_PER_DOUBLING})"]
    initial_bins = _count_bins(
        unpivot_finite_values(df, columns), bin_exprs, len(columns)
    )
    histograms = dict(
        zip(columns, map(_Histogram, initial_bins, probabilities.values()))
    )
    while True:
        unresolved = {
            name: hist.open_cells(rank_error) for name, hist in histograms.items()
        }
        unresolved = {name: bins for name, bins in unresolved.items() if len(bins)}
        if not unresolved:
            return {name: hist.quantiles() for name, hist in histograms.items()}
        refined_bins = _subdivide_bins(
            unpivot_finite_values(df, list(unresolved)), unresolved.values()
        )
        for name, bins in zip(unresolved, refined_bins):
            histograms[name].replace(unresolved[name], bins)
