"""Detect benchmark contamination in training documents using a positional index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchrank.llm.frames import join_lookup, store
from searchrank.llm.positional_index import PositionalIndex, extract_terms


def build_benchmark_windows(benchmark: DataFrame, window_size: int = 10) -> DataFrame:
    """Split ``benchmark`` (item_id, text) into sliding windows of ``window_size`` terms.

    Returns ``item_id``, ``phrase_id`` and ``words``. Shorter items produce one window, and items
    with no terms produce none. Identical windows share a ``phrase_id``, so each is searched once.
    """
    items = benchmark.select("item_id", extract_terms("text").alias("terms")).filter(
        "size(terms) > 0"
    )
    start_positions = F.sequence(
        F.lit(1), F.greatest(F.size("terms") - window_size + 1, F.lit(1))
    )
    words = F.slice("terms", F.col("first"), window_size)
    windows = items.withColumn("first", F.explode(start_positions))
    return store(
        windows.select(
            "item_id", F.xxhash64(words).alias("phrase_id"), words.alias("words")
        ).distinct()
    )


def measure_contamination(
    index: PositionalIndex, benchmark: DataFrame, window_size: int = 10, slop: int = 2
) -> DataFrame:
    """Measure the overlap between each indexed document and the benchmark.

    Returns, per ``doc_id``: ``n_words``; ``n_hit``, the number of words covered by exact window
    matches; ``items``, the sorted IDs of the matched items; and ``contaminated``, whether there is
    an exact match. ``n_near`` and ``near_items`` are the equivalents for proximity matches, where
    words may be offset by up to ``slop`` positions. These include exact matches as well as passages
    with inserted or transposed words.

    Null text has no words. Rows with the same ``doc_id`` are merged by position into one document,
    so duplicate rows count once. A null ``doc_id`` never matches. Matches with a null ``item_id``
    contribute to the word counts but are omitted from the item lists.
    """
    windows = build_benchmark_windows(benchmark, window_size)
    matches = store(index.search(windows.select("phrase_id", "words"), slop))
    matches = matches.withColumn("exact", F.col("distance") == 0)
    doc_lengths = store(index.lengths())

    matched_positions = F.explode(
        F.sequence("start", F.col("start") + F.col("length") - 1)
    )
    hit_counts = (
        matches.join(doc_lengths, "doc_id")
        .withColumn("position", matched_positions)
        .filter("position >= 0 AND position < n_words")
        .groupBy("doc_id", "position")
        .agg(F.max("exact").alias("exact"))
        .groupBy("doc_id")
        .agg(F.count_if("exact").alias("n_hit"), F.count("*").alias("n_near"))
    )
    item_matches = join_lookup(
        matches, windows.select("phrase_id", "item_id"), ["phrase_id"]
    )
    items_per_doc = item_matches.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("item_id")))).alias(
            "items"
        ),
        F.sort_array(F.collect_set("item_id")).alias("near_items"),
    )
    return doc_lengths.join(
        hit_counts.join(items_per_doc, "doc_id"), "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "n_words",
        "coalesce(n_hit, 0L) AS n_hit",
        "coalesce(items, array()) AS items",
        "coalesce(n_hit > 0, false) AS contaminated",
        "coalesce(n_near, 0L) AS n_near",
        "coalesce(near_items, array()) AS near_items",
    )
