"""Near-duplicate clustering using MinHash LSH with tensored banding, verified on full shingle sets.

1. Sketch every text and deduplicate texts with identical shingle sets.
2. Pair the half-keys shared by multiple texts into table keys, which define the LSH buckets.
3. Compare each text with others that have the same bucket leader. This connects most of a
   duplicate cluster in linear time, regardless of its size.
4. In buckets that still hold many components (e.g. because of shared boilerplate), drop texts that
   have too many unique shingles to match anything else in the bucket.
5. Split each bucket that spans multiple components into tiles and check every cross-component
   pair, so no candidate is missed.

Tiles are bounded in size and emit only edges that merge two components. No step materializes all
pairs in a bucket, and only candidate texts are shuffled with a tile.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchrank.llm import text
from searchrank.llm.components import connected_components
from searchrank.llm.frames import (
    Batches,
    ColumnBatch,
    join_lookup,
    map_batches,
    add_text_metrics,
    store,
    store_with_cleanup,
    sanitize_text,
)
from searchrank.llm.shingles import (
    PARITY_WORDS,
    SimilarityRule,
    compute_parity_sketches,
)
from searchrank.llm.text import RaggedArray

# A text with up to this many shingles occupies one slot in a block; longer texts occupy more.
_SHINGLES_PER_SLOT = 1000


def _compute_sketches(texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    def sketch_chunk(chunk: pa.Array) -> ColumnBatch:
        shingle_sets = rule.sets(chunk)
        half_keys = rule.halves(shingle_sets)
        return {
            "n_shingles": shingle_sets.lengths,
            "fingerprint": [
                xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
            ],
            "halves": pa.FixedSizeListArray.from_arrays(
                half_keys.ravel(), half_keys.shape[1]
            ),
            "parity": [row.tobytes() for row in compute_parity_sketches(shingle_sets)],
        }

    schema = "n_shingles long, fingerprint binary, halves array<long>, parity binary"
    return store(add_text_metrics(texts, sketch_chunk, schema).drop("text"))


def _assign_lsh_buckets(unique_sketches: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return the members of every LSH bucket that holds more than one text.

    The columns are ``bucket``, ``table_no``, ``doc_id``, ``places`` (slot count) and ``leader``.
    """
    # A half-key that is unique to one text cannot be part of a shared table key.
    singleton_masks = (
        unique_sketches.select("doc_id", F.posexplode("halves").alias("place", "half"))
        .groupBy("half")
        .agg(
            F.count("*").alias("n"),
            *(F.min(name).alias(name) for name in ("doc_id", "place")),
        )
        .filter("n = 1")
        .groupBy("doc_id")
        .agg(F.expr("bit_or(shiftleft(1L, place))").alias("private"))
    )
    num_keys = rule.half_keys
    shared_sql = "filter(sequence({0}, {0} + {1} - 1), at -> getbit(coalesce(private, 0L), at) = 0)"
    entries = store(
        unique_sketches.join(singleton_masks, "doc_id", "left")
        .selectExpr("*", f"explode({shared_sql.format(0, num_keys)}) AS first")
        .selectExpr("*", f"explode({shared_sql.format(num_keys, num_keys)}) AS second")
        .selectExpr(
            "xxhash64(halves[first], halves[second]) AS bucket",
            f"first * {num_keys} + second - {num_keys} AS table_no",
            "doc_id",
            f"ceil(n_shingles / {_SHINGLES_PER_SLOT}) AS places",
        )
    )
    bucket_stats = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("n")
    )
    return store(
        join_lookup(entries, store(bucket_stats.filter("n > 1").drop("n")), ["bucket"])
    )


def _block_id(num_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(num_blocks_col))


def _build_leader_tiles(members: DataFrame, block_places: int) -> DataFrame:
    """Group texts into blocks by their most frequent leader, adding the leader to each block."""
    followers = store(
        members.filter("leader != doc_id")
        .groupBy("doc_id", "places")
        .agg(F.mode("leader", deterministic=True).alias("leader"))
    )
    num_blocks = F.ceil(F.sum("places") / block_places).alias("blocks")
    leaders = store(followers.groupBy("leader").agg(num_blocks))
    follower_blocks = join_lookup(followers, leaders, ["leader"]).select(
        "leader", "doc_id", _block_id("blocks")
    )
    leader_blocks = leaders.selectExpr(
        "leader", "leader", "explode(sequence(0L, blocks - 1))"
    )
    assignments = follower_blocks.union(leader_blocks).toDF("leader", "doc_id", "block")
    return assignments.selectExpr(
        "xxhash64(leader, block) AS tile", "doc_id", "doc_id AS component"
    )


def _find_multi_component_buckets(
    labeled_members: DataFrame, block_places: int
) -> DataFrame:
    """Return the buckets that span multiple components.

    Each row has the bucket's largest component and the block counts for it and for the rest.
    """
    return store(
        labeled_members.groupBy("bucket", "component")
        .agg(F.sum("places").alias("places"))
        .groupBy("bucket")
        .agg(
            F.max_by("component", "places").alias("main"),
            F.ceil(F.max("places") / block_places).alias("main_blocks"),
            F.ceil((F.sum("places") - F.max("places")) / block_places).alias(
                "other_blocks"
            ),
        )
        .filter("other_blocks > 0")
    )


def _find_isolated_docs(
    candidates: DataFrame, texts: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Return the ids in ``candidates`` that share too few shingles with the rest to match any."""

    def extract_shingles(chunk: pa.Array) -> ColumnBatch:
        shingle_sets = rule.sets(chunk)
        return {
            "shingles": pa.ListArray.from_arrays(
                shingle_sets.offsets, shingle_sets.values.view(np.int64)
            )
        }

    size_aggs = F.sum("n_shingles").alias("total"), F.min("n_shingles").alias("least")
    candidates = store(candidates.groupBy("doc_id").agg(*size_aggs))
    unique_shingle_counts = (
        add_text_metrics(
            join_lookup(texts, candidates, ["doc_id"], "left_semi"),
            extract_shingles,
            "shingles array<long>",
        )
        .select("doc_id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
        .filter("holders = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("own"))
    )
    is_isolated = 100 * (F.col("total") - F.col("own")) < rule.min_percent * F.col(
        "least"
    )
    return store(
        candidates.join(unique_shingle_counts, "doc_id")
        .filter(is_isolated)
        .select("doc_id")
    )


def _build_cross_component_tiles(
    labeled_members: DataFrame, mixed_buckets: DataFrame
) -> DataFrame:
    """Build tiles that cover every cross-component pair of texts in each bucket.

    A tile is a pair of blocks. Blocks of the largest component need not be paired with each other.
    """
    in_main = F.col("component") == F.col("main")
    other_blocks = F.col("other_blocks")
    block = F.when(in_main, other_blocks + _block_id("main_blocks")).otherwise(
        _block_id("other_blocks")
    )
    partner_limit = F.when(in_main, other_blocks).otherwise(
        other_blocks + F.col("main_blocks")
    )
    tile = F.xxhash64(
        "bucket", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return (
        join_lookup(labeled_members, mixed_buckets, ["bucket"])
        .withColumn("block", block)
        .withColumn(
            "partner",
            F.explode(F.array_remove(F.sequence(F.lit(0), partner_limit - 1), block)),
        )
        .select(tile.alias("tile"), "doc_id", "component", "table_no")
    )


def _partition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition("tile").sortWithinPartitions("tile", "component")


def _rebatch_by_tile(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by tile into small batches without splitting any tile."""
    pending = []
    for batch in batches:
        chunk_size = max(1, len(batch) * text.CHUNK_BYTES // batch.nbytes)
        for chunk in (
            batch.slice(start, chunk_size) for start in range(0, len(batch), chunk_size)
        ):
            tile_ids = chunk["tile"].to_numpy()
            last_tile_start = int(np.searchsorted(tile_ids, tile_ids[-1]))
            if (
                last_tile_start
                or pending
                and pending[-1]["tile"][0].as_py() != tile_ids[0]
            ):
                yield pa.concat_batches([*pending, chunk[:last_tile_start]])
                pending = []
            pending.append(chunk[last_tile_start:])
    if pending:
        yield pa.concat_batches(pending)


def _get_comparison_ranges(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each row, the start and end indices of the later components in its tile."""
    tile_ids = batch["tile"].to_numpy()
    components = batch["component"].to_numpy()
    tile_starts = text.find_run_starts(tile_ids)
    component_starts = np.union1d(tile_starts, text.find_run_starts(components))
    return tuple(
        np.repeat(np.r_[starts[1:], len(batch)], np.diff(starts, append=len(batch)))
        for starts in (component_starts, tile_starts)
    )


def _filter_candidates(
    tiles: DataFrame, unique_sketches: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Keep the rows of ``tiles`` whose sketches allow a match with another component.

    A pair is considered only in the first LSH table in which it collides.
    """

    def filter_batches(batches: Batches) -> Iterator[ColumnBatch]:
        for batch in _rebatch_by_tile(batches):
            sizes = batch["n_shingles"].to_numpy()
            table_ids = batch["table_no"].to_numpy()
            parity = RaggedArray.from_binary(batch["parity"], np.uint64).values.reshape(
                -1, PARITY_WORDS
            )
            half_keys = (
                batch["halves"]
                .flatten()
                .to_numpy()
                .reshape(len(batch), 2, rule.half_keys)
            )
            is_candidate = np.zeros(len(batch), bool)
            for left, right in rule.possible_pairs(
                sizes, parity, *_get_comparison_ranges(batch)
            ):
                first, second = (half_keys[left] == half_keys[right]).argmax(axis=2).T
                is_first_table = first * rule.half_keys + second == table_ids[left]
                is_candidate[left[is_first_table]] = is_candidate[
                    right[is_first_table]
                ] = True
            yield {
                name: batch[name].filter(is_candidate)
                for name in ("tile", "doc_id", "component")
            }

    with_sketches = tiles.join(unique_sketches.drop("fingerprint"), "doc_id")
    return map_batches(
        _partition_by_tile(with_sketches),
        filter_batches,
        "tile long, doc_id long, component long",
    )


def _verify_edges(
    tiles: DataFrame, texts: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Verify pairs on full shingle sets and return a spanning forest of each tile's components."""

    def verify_batches(batches: Batches) -> Iterator[ColumnBatch]:
        for batch in _rebatch_by_tile(batches):
            shingle_sets, (starts, ends) = rule.sets(
                batch["text"]
            ), _get_comparison_ranges(batch)
            labels, edge_indices = starts.copy(), []
            for left, right in rule.possible_pairs(
                shingle_sets.lengths,
                compute_parity_sketches(shingle_sets),
                starts,
                ends,
            ):
                is_unmerged = labels[left] != labels[right]
                for i, j in zip(
                    left[is_unmerged].tolist(), right[is_unmerged].tolist()
                ):
                    if labels[i] != labels[j] and rule.links(
                        shingle_sets[i], shingle_sets[j]
                    ):
                        labels[labels == labels[j]] = labels[i]
                        edge_indices += [i, j]
            endpoints = batch["component"].to_numpy()[edge_indices]
            yield {"node": endpoints[::2], "component": endpoints[1::2]}

    with_text = join_lookup(texts, store(tiles), ["doc_id"]).select(
        "tile", "component", sanitize_text()
    )
    return map_batches(
        _partition_by_tile(with_text), verify_batches, "node long, component long"
    )


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = join_lookup(
        df, components.withColumnRenamed("node", "doc_id"), ["doc_id"], "left"
    )
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


def _cluster_texts(
    texts: DataFrame, rule: SimilarityRule, block_places: int
) -> DataFrame:
    sketches = _compute_sketches(texts, rule)
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    by_fingerprint = valid_sketches.groupBy(
        "fingerprint", "n_shingles", "halves", "parity"
    )
    unique_sketches = store(by_fingerprint.agg(F.min("doc_id").alias("doc_id")))
    members = _assign_lsh_buckets(unique_sketches, rule)
    initial_components = connected_components(
        _verify_edges(_build_leader_tiles(members, block_places), texts, rule)
    )

    labeled_members = _with_components(members, initial_components)
    mixed_buckets = _find_multi_component_buckets(labeled_members, block_places)
    if not (
        hot_buckets := mixed_buckets.filter("other_blocks > 1").select("bucket")
    ).isEmpty():
        hot_members = join_lookup(members, hot_buckets, ["bucket"], "left_semi")
        isolated_docs = _find_isolated_docs(
            unique_sketches.join(hot_members, "doc_id", "left_semi"), texts, rule
        )
        labeled_members = labeled_members.join(
            hot_members.join(isolated_docs, "doc_id"), ["bucket", "doc_id"], "left_anti"
        )
        labeled_members = store(labeled_members)
        mixed_buckets = _find_multi_component_buckets(labeled_members, block_places)
    candidates = _filter_candidates(
        _build_cross_component_tiles(labeled_members, mixed_buckets),
        unique_sketches,
        rule,
    )

    canonical_ids = unique_sketches.select(
        "fingerprint", F.col("doc_id").alias("original")
    )
    exact_edges = join_lookup(valid_sketches, canonical_ids, ["fingerprint"]).select(
        "doc_id", "original"
    )
    components = connected_components(
        initial_components.union(_verify_edges(candidates, texts, rule)).union(
            exact_edges
        )
    )
    return _with_components(sketches, components).selectExpr(
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "doc_id <=> component AS kept",
    )


def cluster_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule(), block_places: int = 500
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    The component id is the smallest integer ``doc_id`` in the connected component, and that
    document is kept. Words are ASCII-lowercased before comparison. A text shorter than the shingle
    size forms a single shingle; a null text or one without words has no shingles and matches
    nothing. Rows with the same ``doc_id`` are treated as one document with the union of their
    edges, and a row with a null ``doc_id`` is a singleton. Each task compares blocks of about
    ``block_places`` texts; this setting does not affect the result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return store_with_cleanup(lambda: _cluster_texts(texts, rule, block_places))
