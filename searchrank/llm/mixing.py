"""Mix sources to target weights using full copies plus a Pareto order sample of the remainder.

Only document ids and sizes are shuffled, and everything runs in Spark SQL.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchrank.llm.frames import join_lookup, store, uniform
from searchrank.llm.text import WORD_PATTERN
from searchrank.operators.ordering import number_rows

# Sampling is stratified by source and length bucket. Lengths in a bucket differ by at most this
# factor.
_LENGTH_BUCKET_RATIO = 1.5

# Allocate the remaining word budget proportionally, from the longest bucket to the shortest, so
# that shorter documents compensate for rounding in the sample sizes of the longer ones.
_SAMPLE_SIZES_SQL = """
    aggregate(
        classes,
        named_struct('wanted', remainder, 'offered', source_size, 'drawn', array_repeat(0L, 0)),
        (state, class) -> transform(
            array(bigint(round(
                class.n_docs * least(greatest(state.wanted / state.offered, 0), 1)))),
            n -> named_struct(
                'wanted', state.wanted - least(n * class.drawn_size, class.words),
                'offered', state.offered - class.words,
                'drawn', array_append(state.drawn, n)))[0],
        state -> state.drawn)
"""


def _null_safe_key(name: str) -> Column:
    """Build a null-safe join key from the named column."""
    return F.coalesce(F.concat(F.lit("="), F.col(name).cast("string")), F.lit(""))


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source`` and ``size`` (word count, 0 for null text) for every row."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    return store(docs.select("doc_id", "source", size.alias("size")))


def assign_cyclic_weights(sizes: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    numbered = number_rows(
        sizes.select("source").distinct(), [F.asc_nulls_last("source")], "place"
    )
    index = ((F.col("place") - 1) % len(weight_cycle)).cast("int")
    return numbered.select(
        "source",
        F.lit([float(weight) for weight in weight_cycle])[index].alias("weight"),
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, fraction: float = 1.0, max_copies: int = 3
) -> DataFrame:
    """Return each ``source`` with its ``source_size`` and ``target`` word count.

    A ``fraction`` of the total word count is allocated according to ``weights`` (source, weight).
    Each target is capped at ``max_copies`` times the source size, and the excess is redistributed
    by weight among the uncapped sources until no cap is exceeded. A null source is treated as a
    regular source, and a source without a weight gets a target of 0.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    join_key = _null_safe_key("source").alias("key")
    weights = weights.groupBy(join_key).agg(F.max("weight").alias("weight"))
    weighted = totals.select("*", join_key).join(weights, "key", "left")
    sources = store(
        weighted.withColumn("weight", F.greatest(F.col("weight"), F.lit(0.0)))
    )

    # Water-filling: raise the words per unit of weight until no additional source hits its cap.
    cap = F.col("source_size") * float(max_copies)
    words_per_weight = 0.0
    prev_num_capped = -1
    while True:
        is_capped = cap <= F.col("weight") * words_per_weight
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            break
        words_per_weight = (fraction * total_words - capped_words) / uncapped_weight
        prev_num_capped = num_capped
    target = F.least(cap, F.col("weight") * words_per_weight)
    return sources.select("source", "source_size", target.alias("target"))


def pareto_sample(df: DataFrame, stratum_cols: Sequence[str], seed: int) -> DataFrame:
    """Flag exactly ``sample_size`` rows per stratum as ``drawn`` (Rosen, 1997).

    Rows are ranked by the odds of a uniform random value divided by the odds of their
    ``inclusion`` probability. The lowest are selected, with ties broken by the smallest ``doc_id``.
    A probability of 1 or more guarantees selection. Ranking uses a distributed sort, so strata can
    be arbitrarily large. The stratum columns must not be null.
    """
    rand = uniform("doc_id", seed=seed)
    inclusion_prob = F.least(F.col("inclusion"), F.lit(1.0))
    odds_ratio = F.try_divide(rand / (1 - rand) * (1 - inclusion_prob), inclusion_prob)
    sort_cols = [*stratum_cols, F.asc_nulls_last("odds_ratio"), "doc_id"]
    ranked = number_rows(df.withColumn("odds_ratio", odds_ratio), sort_cols, "place")
    min_ranks = ranked.groupBy(*stratum_cols).agg(F.min("place").alias("first_place"))
    is_sampled = F.col("place") - F.col("first_place") < F.col("sample_size")
    flagged = join_lookup(
        ranked, min_ranks, stratum_cols, spread_by=["place"]
    ).withColumn("drawn", is_sampled)
    return flagged.drop("place", "first_place")


def _plan_length_buckets(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute the word count, full copies and sample size for each source and length bucket."""
    size = F.col("size")
    bucket_stats = doc_sizes.groupBy("key", "length_class").agg(
        F.count("*").alias("n_docs"),
        F.sum(size).alias("words"),
        F.try_divide(F.sum(size.cast("double") * size), F.sum(size)).alias(
            "drawn_size"
        ),
    )
    # Bucket widths grow geometrically, so each source collects at most about 50 buckets.
    bucket_list = F.collect_list(
        F.struct("length_class", "n_docs", "words", "drawn_size")
    )
    by_source = bucket_stats.groupBy("key").agg(
        F.sort_array(bucket_list, asc=False).alias("all_classes")
    )
    full_copies = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    plan = by_source.join(
        targets.withColumn("key", _null_safe_key("source")), "key"
    ).withColumns(
        {
            "classes": F.filter("all_classes", lambda bucket: bucket.words > 0),
            "whole_copies": full_copies,
            "remainder": F.col("target") - full_copies * F.col("source_size"),
        }
    )
    with_sample_sizes = plan.withColumn("sample_sizes", F.expr(_SAMPLE_SIZES_SQL))
    return with_sample_sizes.select(
        "*", F.posexplode("all_classes").alias("place", "entry")
    ).select(
        "key",
        "entry.length_class",
        "entry.words",
        "source_size",
        "target",
        "whole_copies",
        F.coalesce(F.get("sample_sizes", "place"), F.lit(0)).alias("sample_size"),
    )


def plan_mix(sizes: DataFrame, targets: DataFrame, seed: int = 1) -> DataFrame:
    """Compute each document's number of ``copies`` and the words they contribute (``taken``).

    Every document gets as many full copies as fit into its source's target. The remainder is
    sampled, with each length bucket's sample size fixed up front to keep the total word count
    close to the target. Within a bucket, inclusion probabilities are proportional to size.
    Documents without words get no copies. The result has one row per row of ``sizes``, including
    duplicates, and is deterministic for the same rows and ``seed``.
    """
    length_bucket = F.coalesce(F.floor(F.log(_LENGTH_BUCKET_RATIO, "size")), F.lit(-1))
    doc_sizes = sizes.select("doc_id", "source", "size").withColumns(
        {"key": _null_safe_key("source"), "length_class": length_bucket}
    )
    stratum_cols = ["key", "length_class"]
    doc_sizes = join_lookup(
        doc_sizes, store(_plan_length_buckets(doc_sizes, targets)), stratum_cols
    )
    inclusion_prob = F.try_divide(
        F.col("sample_size").cast("double") * F.col("size"), "words"
    )
    sampled = pareto_sample(
        doc_sizes.withColumn("inclusion", inclusion_prob), stratum_cols, seed
    )
    copies = F.when(
        F.col("size") > 0, F.col("whole_copies") + F.col("drawn").cast("long")
    )
    return sampled.withColumn("copies", copies.otherwise(0)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` according to ``plan``, preserving all columns.

    Rows with the same ``doc_id`` (including null) each get the rounded mean of their copy counts.
    """
    join_key = _null_safe_key("doc_id").alias("key")
    copy_counts = plan.groupBy(join_key).agg(
        F.round(F.avg("copies")).cast("int").alias("copies")
    )
    keyed_docs = docs.select(join_key, F.struct("*").alias("row"))
    selected = join_lookup(
        keyed_docs,
        store(copy_counts.filter("copies > 0")),
        ["key"],
        spread_by=["row.text"],
    )
    return selected.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )
