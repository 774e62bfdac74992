"""A Parquet-backed positional inverted index with phrase and proximity search in Spark SQL.

Each task indexes its own documents into a segment sorted by term. Building the index therefore
needs no shuffle, and even the most frequent term is distributed as evenly as the documents are.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchrank.llm.frames import join_lookup, store
from searchrank.sources.output import OutputStore
from searchrank.sources.tables import get_table_path

MAX_PHRASE_TERMS = 63

# All non-alphanumeric ASCII characters. Java regexes match explicit lists faster than ranges.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)

# Positions are joined on buckets of this width to limit fan-out when a term dominates a document.
_POSITION_BUCKET_WIDTH = 16


def _split_on_separators(text: Column | str) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{_SEPARATORS}]+"), "")


def _normalize_term(word: Column) -> Column:
    # ``lower`` also changes non-ASCII letters, but ``translate`` is far slower, so use it only for
    # non-ASCII words.
    translated = F.translate(word, ascii_uppercase, ascii_lowercase)
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(
        translated
    )


def extract_terms(text: Column | str) -> Column:
    """Tokenize a text into an ordered array of terms. Null text yields an empty array.

    A term is a run of digits, letters and non-ASCII characters, with ASCII letters lowercased.
    """
    return F.transform(_split_on_separators(text), _normalize_term)


def _position_bucket(position: Column) -> Column:
    return F.floor(position / _POSITION_BUCKET_WIDTH)


@dataclass(frozen=True)
class PositionalIndex:
    """Postings of ``term_id``, ``doc_id`` and the term's zero-based ``position`` in the document.

    A term's id is its 64-bit hash. Every document ends with a sentinel posting with a null term.
    """

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, index_dir: str | None = None) -> Self:
        """Index the ``text`` column into ``index_dir``, or into a temporary table if omitted."""
        words_with_sentinel = F.array_append(
            _split_on_separators("text"), F.lit(None).cast("string")
        )
        tokens = docs.select(
            "doc_id", F.posexplode(words_with_sentinel).alias("position", "word")
        )
        word = F.col("word")
        term_id = F.when(word.isNotNull(), F.xxhash64(_normalize_term(word))).alias(
            "term_id"
        )
        segments = tokens.select(term_id, "doc_id", "position").sortWithinPartitions(
            "term_id"
        )
        if index_dir is None:
            return cls(store(segments))
        return cls(
            OutputStore(docs.sparkSession, index_dir).store("postings", segments)
        )

    @classmethod
    def open(cls, spark: SparkSession, index_dir: str) -> Self:
        return cls(spark.read.parquet(get_table_path(index_dir, "postings")))

    def lengths(self) -> DataFrame:
        """Return one row per ``doc_id`` with its word count, ``n_words``."""
        sentinels = self.postings.filter("term_id IS NULL")
        return sentinels.groupBy("doc_id").agg(
            F.max("position").cast("long").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of ``phrases`` (phrase_id, words), each with 1 to 63 terms.

        The result has ``phrase_id``, ``doc_id``, ``start``, ``length`` and ``distance``. The
        phrase's rarest term anchors the start position. Every other term must occur within
        ``slop`` positions of its expected position. The distance is the largest such deviation, so
        0 is an exact match. A single word can match a repeated phrase term twice, but never in an
        exact match.

        The rarest term's postings generate candidate starts, the second rarest prunes most of
        them, and the long posting lists of frequent terms are checked only for the remaining
        documents. Frequency ties go to the earlier term, and empty phrases match nothing.
        """
        ranked_terms = self._rank_terms(phrases)
        anchors = ranked_terms.filter("rarity = 0").select(
            "phrase_id", "length", "term_id", "offset"
        )
        candidates = store(
            join_lookup(self._postings_of(anchors), anchors, ["term_id"]).selectExpr(
                "phrase_id",
                "doc_id",
                "position - offset AS start",
                "length",
                "0 AS distance",
            )
        )
        two_term_matches = self._intersect(
            candidates, ranked_terms.filter("rarity = 1"), slop
        ).drop("found")
        pruned_candidates = store(
            two_term_matches.unionByName(candidates.filter("length = 1").distinct())
        )

        long_candidates = pruned_candidates.filter("length > 2")
        long_matches = self._intersect(
            long_candidates, ranked_terms.filter("rarity > 1"), slop
        )
        long_matches = long_matches.filter("found = length - 2").drop("found")
        return long_matches.unionByName(pruned_candidates.filter("length <= 2"))

    def _postings_of(self, terms: DataFrame) -> DataFrame:
        return join_lookup(
            self.postings, terms.select("term_id").distinct(), ["term_id"], "left_semi"
        )

    def _rank_terms(self, phrases: DataFrame) -> DataFrame:
        """Return each phrase's terms with their ``offset`` and ``rarity`` rank (0 is rarest)."""
        length_error = F.raise_error(f"a phrase has more than {MAX_PHRASE_TERMS} terms")
        length = F.when(F.size("words") <= MAX_PHRASE_TERMS, F.size("words")).otherwise(
            length_error
        )
        terms = phrases.filter("size(words) > 0").select(
            "phrase_id",
            length.alias("length"),
            F.posexplode("words").alias("offset", "term"),
        )
        terms = store(
            terms.withColumn("term_id", F.xxhash64("term")).drop("term").distinct()
        )
        frequencies = store(self._postings_of(terms).groupBy("term_id").count())
        with_counts = join_lookup(
            terms, frequencies, ["term_id"], "left", spread_by=["phrase_id"]
        )
        # A term missing from the index has a null count, sorts first and yields no candidates.
        sorted_terms = F.sort_array(
            F.collect_list(F.struct("count", "offset", "term_id"))
        )
        by_phrase = with_counts.groupBy("phrase_id", "length").agg(
            sorted_terms.alias("terms")
        )
        ranked = by_phrase.select("*", F.posexplode("terms").alias("rarity", "term"))
        return store(
            ranked.select(
                "phrase_id", "length", "rarity", "term.offset", "term.term_id"
            )
        )

    def _intersect(
        self, candidates: DataFrame, terms: DataFrame, slop: int
    ) -> DataFrame:
        """Keep ``candidates`` that match any of ``terms`` within ``slop``, counted in ``found``."""
        terms = terms.select("phrase_id", "offset", "term_id")
        doc_ids = candidates.select("doc_id").distinct()
        postings = self._postings_of(terms)
        postings = join_lookup(
            postings, doc_ids, ["doc_id"], "left_semi", spread_by=["position"]
        )

        expected_pos = F.col("start") + F.col("offset")
        buckets = F.sequence(
            _position_bucket(expected_pos - slop), _position_bucket(expected_pos + slop)
        )
        probes = join_lookup(candidates, terms, ["phrase_id"]).withColumn(
            "cell", F.explode(buckets)
        )
        matches = probes.join(
            postings.withColumn("cell", _position_bucket(F.col("position"))),
            ["doc_id", "term_id", "cell"],
        )
        matches = matches.withColumn(
            "gap", F.greatest(F.abs(F.col("position") - expected_pos), "distance")
        )

        # For each distance up to the slop, count the terms within it using one bit per term.
        match_counts = [
            F.expr(
                f"bit_count(bit_or(if(gap <= {distance}, shiftleft(1L, offset), 0L)))"
            )
            for distance in range(slop + 1)
        ]
        grouped = matches.filter(F.col("gap") <= slop).groupBy(
            "phrase_id", "doc_id", "start", "length"
        )
        return (
            grouped.agg(F.array(*match_counts).alias("within"))
            .withColumn("found", F.array_max("within"))
            .withColumn("distance", F.expr("int(array_position(within, found)) - 1"))
            .drop("within")
        )
