"""Connected components of an edge list, using partition-local contraction and pointer jumping."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchrank.llm.frames import Batches, ColumnBatch, join_lookup, map_batches, store


def _contract_edges(batches: Batches) -> Iterator[ColumnBatch]:
    """Replace a partition's edges with one from each node to its local component's smallest node."""
    if not (batches := list(batches)):
        return
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique(
        np.r_[edges["node"], edges["component"]], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = roots != np.arange(len(nodes))
    yield {"node": nodes[is_non_root], "component": nodes[roots[is_non_root]]}


def connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest reachable node. Root nodes are omitted.

    ``edges`` has two integer columns. Each iteration contracts partitions of about
    ``links_per_task`` edges, then redirects every edge to its parent's smallest parent. The number
    of iterations is logarithmic in the longest path. Components can be of any size: edges are
    partitioned by their larger endpoint, so the edges of a hub node are spread across all tasks.
    """
    endpoints = [F.col(name).cast("long") for name in edges.columns]
    directed_edges = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("component")
    )
    pointers = store(directed_edges.filter("node > component"))
    # Partition by both columns initially: ``node`` can only be heavily skewed in the first iteration.
    partition_keys = ["node", "component"]
    while True:
        num_tasks = pointers.count() // links_per_task + 1
        partitioned = (
            pointers.repartition(num_tasks, *partition_keys)
            if num_tasks > 1
            else pointers.coalesce(1)
        )
        pointers = store(
            map_batches(partitioned, _contract_edges, "node long, component long")
        )
        partition_keys = ["node"]
        if num_tasks == 1:
            return pointers
        parents = pointers.groupBy(F.col("node").alias("via")).agg(
            F.min("component").alias("next"), F.count("*").alias("targets")
        )
        parents = store(parents)
        jumps = pointers.withColumnRenamed("component", "via")
        jumps = store(join_lookup(jumps, parents, ["via"], "left", spread_by=["node"]))
        if (
            parents.filter("targets > 1").isEmpty()
            and jumps.filter("next IS NOT NULL").isEmpty()
        ):
            return pointers
        pointers = jumps.select("node", F.coalesce("next", "via").alias("component"))
