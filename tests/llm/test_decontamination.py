"""Test positional index searches against a brute-force scan of every document."""

import hashlib
import re
from collections import defaultdict

from pyspark.sql import functions as F

from searchrank.llm.decontamination import measure_contamination
from searchrank.llm.jobs import benchmark_overlap
from searchrank.llm.positional_index import PositionalIndex, extract_terms
from searchrank.operators.reshape import create_local_dataframe
from tests.llm.corpus import collect_by_key, lower


def terms_of(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))


def compute_expected_overlap(text: str | None, items: list[dict]) -> dict:
    item_ids_by_ngram = defaultdict(set)
    for item in items:
        if words := terms_of(item["text"]):
            for start in range(max(len(words) - 9, 1)):
                item_ids_by_ngram[words[start : start + 10]].add(str(item["item_id"]))
    words = terms_of(text)
    hit_positions = set()
    matched_ids = set()
    for length in set(map(len, item_ids_by_ngram)):
        for start in range(len(words) - length + 1):
            if item_ids := item_ids_by_ngram.get(words[start : start + length]):
                hit_positions.update(range(start, start + length))
                matched_ids |= item_ids
    return {
        "n_words": len(words),
        "n_hit": len(hit_positions),
        "n_items": len(matched_ids),
        "items_sha256": hashlib.sha256(
            ",".join(sorted(matched_ids)).encode()
        ).hexdigest(),
        "contaminated": bool(hit_positions),
    }


def test_overlap_matches_brute_force_scan(
    spark, corpus_dir, documents, items, as_if_large
):
    actual = collect_by_key(benchmark_overlap(spark, corpus_dir))
    assert len(actual) == len(documents)
    for document in documents:
        row, expected = actual[document["doc_id"]], compute_expected_overlap(
            document["text"], items
        )
        assert {name: row[name] for name in expected} == expected
        assert row["n_hit"] <= row["n_near"] <= row["n_words"]
    assert max(row["n_items"] for row in actual.values()) == 3


def test_tokenization_splits_and_lowercases_ascii_only(spark):
    texts = [
        None,
        "",
        "?!",
        " ÄRGER Über, ПРИВЕТ-İSTANBUL. ",
        "\N{KELVIN SIGN}K A\U0001f600B",
    ]
    texts += ["Q".join(map(chr, range(0x250)))]
    docs_df = create_local_dataframe(
        spark, [*enumerate(texts)], "doc_id long, text string"
    )
    terms_df = docs_df.select("doc_id", extract_terms("text").alias("terms"))
    assert {doc_id: tuple(terms) for doc_id, terms in terms_df.collect()} == {
        doc_id: terms_of(text) for doc_id, text in enumerate(texts)
    }
    positions_df = terms_df.select(
        "doc_id", F.posexplode("terms").alias("position", "term")
    )
    expected_df = positions_df.select(F.xxhash64("term"), "doc_id", "position")
    postings_df = PositionalIndex.build(docs_df).postings.dropna(subset="term_id")
    assert sorted(postings_df.collect()) == sorted(expected_df.collect())


def test_proximity_search_returns_match_distance(spark, tmp_path):
    texts = [
        "rare b c d",
        "x rare b x c d",
        "rare b x c x d",
        "rare b c x x x d",
        "b c d b c d",
    ]
    docs_df = create_local_dataframe(
        spark, [*enumerate(texts), (0, texts[0])], "doc_id long, text string"
    )
    PositionalIndex.build(docs_df, str(tmp_path))
    phrases = [(1, ["rare", "b", "c", "d"]), (2, ["b", "unknown"]), (3, []), (4, None)]
    phrases = create_local_dataframe(
        spark, phrases, "phrase_id long, words array<string>"
    )
    matches = (
        PositionalIndex.open(spark, str(tmp_path)).search(phrases, slop=2).collect()
    )
    assert sorted(map(tuple, matches)) == [
        (1, 0, 0, 4, 0),
        (1, 1, 1, 4, 1),
        (1, 2, 0, 4, 2),
    ]


def test_duplicate_ids_are_treated_as_one_document(spark, unruly_docs):
    items = [(7, "b c"), (7, "b c"), (None, "e")]
    benchmark_df = create_local_dataframe(spark, items, "item_id long, text string")
    actual = collect_by_key(
        measure_contamination(PositionalIndex.build(unruly_docs), benchmark_df)
    )
    summary = {
        doc_id: (row["n_words"], row["n_hit"], row["items"])
        for doc_id, row in actual.items()
    }
    assert summary == {1: (6, 3, [7]), 2: (4, 0, []), None: (3, 0, [])}


def test_empty_tables_have_no_overlap(no_docs):
    benchmark_df = no_docs.selectExpr("doc_id AS item_id", "text")
    assert measure_contamination(PositionalIndex.build(no_docs), benchmark_df).isEmpty()
