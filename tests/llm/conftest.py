"""Fixtures for the edge-case corpus tables and for documents with duplicate and null IDs."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from searchrank.session import session_settings
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
    split_words,
)


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(scope="session")
def documents() -> list[dict]:
    return make_edge_case_documents()


@pytest.fixture(scope="session")
def items(documents) -> list[dict]:
    """Return benchmark items: document passages (one duplicated), short texts and edge cases."""
    long_texts = [
        words for row in documents if 40 < len(words := split_words(row["text"])) < 99
    ]
    passages = [" ".join(words[5:25]) for words in long_texts[:6]]
    texts = [*passages, passages[0].upper(), "Two; words", "a a", None, "", "?!"]
    texts += [" ".join(long_texts[0][20:31]), generate_text(random.Random(1), 30)]
    return [{"item_id": item_id, "text": text} for item_id, text in enumerate(texts)]


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory, documents, items) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    table = add_conflicting_columns(pa.Table.from_pylist(documents, DOCUMENTS_SCHEMA))
    (data_dir / "documents.parquet").mkdir()
    for i, part in enumerate((table[:90], table[90:])):
        pq.write_table(part, data_dir / "documents.parquet" / f"{i}.parquet")
    labels = [
        {"doc_id": row["doc_id"], "quality": {"en": 1, "ru": 0}.get(row["lang"])}
        for row in documents
    ]
    pq.write_table(pa.Table.from_pylist(labels), data_dir / "labels.parquet")
    pq.write_table(pa.Table.from_pylist(items), data_dir / "benchmark.parquet")
    return str(data_dir)


@pytest.fixture
def unruly_docs(spark):
    """Return documents with a duplicate row, an ID with two different texts, and null IDs."""
    rows = [
        (1, "a b c d e f", "en", "s"),
        (1, "a b c d e f", "en", "s"),
        (2, "g h i", "en", "s"),
        (2, "j k l m", "de", None),
        (None, "n o p", None, "s"),
        (None, None, None, None),
    ]
    records = [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(
        add_conflicting_columns(pa.Table.from_pylist(records, DOCUMENTS_SCHEMA))
    )


@pytest.fixture
def no_docs(unruly_docs):
    return unruly_docs.limit(0)
