"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All but the last preserve the columns of ``docs``,
regardless of their names. Null text is treated as empty, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchrank.functions.fragments import quoted
from searchrank.llm.decontamination import measure_contamination
from searchrank.llm.frames import join_lookup, store_with_cleanup
from searchrank.llm.jobs import pack_tokens, plan_standard_mix, read_corpus_table
from searchrank.llm.language_id import (
    UNDETERMINED_LANGUAGE,
    fit_language_identifier,
    identify_languages,
)
from searchrank.llm.mixing import apply_mix
from searchrank.llm.near_duplicates import cluster_near_duplicates
from searchrank.llm.positional_index import PositionalIndex
from searchrank.sources.output import OutputStore

MIN_LANGUAGE_SCORE = 0.25


def _exclude_docs(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    excluded_ids = excluded_docs.select(
        F.col("doc_id").cast(docs.schema["doc_id"].dataType)
    )
    return join_lookup(docs, excluded_ids, ["doc_id"], "left_anti").select(
        *map(quoted, docs.columns)
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that contain no letters or match no known language.

    The language model is trained on the ``lang`` column; if no document is labeled, all are dropped.
    """
    model = fit_language_identifier(docs)
    predictions = identify_languages(
        docs.select("text", F.struct("*").alias("document")), model
    )
    is_known = (F.col("lang_pred") != UNDETERMINED_LANGUAGE) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return predictions.filter(is_known).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest ID.

    For rows with the same ``doc_id``, keep one whose text sorts first in code point order.
    """
    clusters = cluster_near_duplicates(docs)
    deduped_docs = _exclude_docs(docs, clusters.filter("NOT kept"))
    duplicate_ids = (
        clusters.groupBy("doc_id").count().filter("count > 1 AND doc_id IS NOT NULL")
    )
    if duplicate_ids.isEmpty():
        return deduped_docs
    has_id = F.col("doc_id").isNotNull()
    first_doc = F.min_by(F.struct("*"), F.coalesce("text", F.lit(""))).alias("document")
    unique_docs = (
        deduped_docs.filter(has_id)
        .groupBy("doc_id")
        .agg(first_doc)
        .select("document.*")
    )
    return unique_docs.union(deduped_docs.filter(~has_id))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words from a benchmark item."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    report = store_with_cleanup(
        lambda: measure_contamination(PositionalIndex.build(docs), benchmark, slop=0)
    )
    return _exclude_docs(docs, report.filter("contaminated"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (up to 3x) to match each source's target weight."""
    return apply_mix(docs, plan_standard_mix(docs))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each row as bit-packed token IDs and return its location and checksum."""
    return pack_tokens(docs, output_dir)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the output of the final stage.

    Each stage's output is saved in ``output_dir`` under the stage name, and token files go in the
    ``corpus`` subdirectory. Rerunning with the same directory skips the completed stages.
    """
    output_store = OutputStore(spark, output_dir)
    output_store.claim(sf_dir=sf_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_kwargs = (
            {"output_dir": output_store.path("corpus")} if stage is write_tokens else {}
        )
        docs = output_store.stage(
            name, partial(stage, spark, docs, sf_dir, **stage_kwargs)
        )
    return docs
