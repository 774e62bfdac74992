"""Jobs that run the corpus operators on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``findings`` (value, path, before,
after, is_secret). Each job reads only the tables it needs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchrank.cluster import new_folder
from searchrank.llm import mixing
from searchrank.llm.decontamination import measure_contamination
from searchrank.llm.html_extraction import extract_main_text, find_consensus_paths
from searchrank.llm.language_id import fit_language_identifier, identify_languages
from searchrank.llm.language_model import score_texts
from searchrank.llm.near_duplicates import cluster_near_duplicates
from searchrank.llm.ngram_counts import count_ngrams
from searchrank.llm.positional_index import PositionalIndex
from searchrank.llm.quality import fit_quality_model, evaluate_quality
from searchrank.llm.secret_scan import (
    find_common_words,
    find_candidates,
    fit_secret_classifier,
    scan_secrets,
)
from searchrank.llm.shingles import SimilarityRule
from searchrank.llm.token_files import read_token_files, write_token_files
from searchrank.llm.warc import read_archive, write_archive
from searchrank.sources.tables import get_table_path

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2


def read_corpus_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(get_table_path(input_dir, name))


def held_out(num_folds: int) -> Column:
    """Return a boolean column marking the held-out fold of a hash split on ``doc_id``."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(2)
        .alias("held_out")
    )


def get_default_tokenizer_path() -> str:
    """Return the path of the byte-level tokenizer under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def secret_candidates(spark: SparkSession, input_dir: str) -> DataFrame:
    """List candidate credentials to be manually labelled for the ``findings`` table."""
    return find_candidates(read_corpus_table(spark, input_dir, "documents"))


def document_secrets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Scan all documents for credentials with a forest classifier trained on ``findings``."""
    docs = read_corpus_table(spark, input_dir, "documents")
    model = fit_secret_classifier(
        read_corpus_table(spark, input_dir, "findings"), find_common_words(docs)
    )
    return scan_secrets(docs, model)


def document_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Evaluate document quality with length and repetition rules and a trained classifier."""
    docs = read_corpus_table(spark, input_dir, "documents").select("doc_id", "text")
    model = fit_quality_model(docs, read_corpus_table(spark, input_dir, "labels"))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    result_cols = "base_failed", "kept", "probability"
    return evaluate_quality(docs, model).select("doc_id", *count_cols, *result_cols)


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract each page's main text using the consensus DOM paths of its host."""
    pages = read_corpus_table(spark, input_dir, "pages")
    return extract_main_text(pages, find_consensus_paths(pages)).selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "path",
        "by_consensus",
    )


def archive_pages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to a seekable WARC archive and read back the record metadata."""
    archive_dir = output_dir or new_folder(spark)
    write_archive(read_corpus_table(spark, input_dir, "pages"), archive_dir)
    records = read_archive(spark, archive_dir, payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on a 75% training split."""
    docs = read_corpus_table(spark, input_dir, "documents")
    model = fit_language_identifier(docs.filter(~held_out(4)))
    predictions = identify_languages(docs.select("doc_id", "text"), model)
    return predictions.select("doc_id", held_out(4), "lang_pred", "score")


def document_likelihoods(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on six of seven folds."""
    docs = read_corpus_table(spark, input_dir, "documents")
    counts = count_ngrams(docs.filter(~held_out(7)))
    return score_texts(docs, counts).select(
        "doc_id",
        held_out(7),
        "n_tokens",
        "n_known",
        F.lit(counts.total_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.expr("pow(10, -score / n_tokens)").alias("perplexity"),
    )


def benchmark_overlap(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index all documents and report each one's word 10-gram overlap with the benchmark."""
    index = PositionalIndex.build(
        read_corpus_table(spark, input_dir, "documents"), output_dir
    )
    return measure_contamination(
        index, read_corpus_table(spark, input_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(sort_array(CAST(items AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
        "n_near",
        "bigint(size(near_items)) AS n_near_items",
    )


def duplicate_classes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity on three-word shingles."""
    docs = read_corpus_table(spark, input_dir, "documents")
    return cluster_near_duplicates(
        docs, SimilarityRule(shingle_words=3, min_percent=85)
    )


def pack_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_path: str | None = None
) -> DataFrame:
    """Write ``docs`` to token files and read back each document's location and checksum."""
    token_dir = output_dir or new_folder(docs.sparkSession)
    write_token_files(
        docs, token_dir, tokenizer_path or get_default_tokenizer_path(), EOS_TOKEN_ID
    )
    return read_token_files(docs.sparkSession, token_dir, with_ids=False)


def packed_tokens(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tokenize all documents into bit-packed files and read back their metadata."""
    return pack_tokens(read_corpus_table(spark, input_dir, "documents"), output_dir)


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a data mix with the word count of ``docs`` and cyclic source weights 5, 2, 1."""
    sizes = mixing.compute_document_sizes(docs)
    targets = mixing.compute_source_targets(
        sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    )
    return mixing.plan_mix(sizes, targets)


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return how many times each document is sampled in the standard mix."""
    return plan_standard_mix(read_corpus_table(spark, input_dir, "documents"))
