"""Tests that token files round-trip the exact ids the tokenizer produces for each full text."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from searchrank.llm.jobs import get_default_tokenizer_path, pack_tokens, packed_tokens
from searchrank.llm.packed_ids import PackedIdReader, get_bit_width, pack, unpack
from searchrank.llm.task_files import open_file
from searchrank.llm.token_files import read_token_files, write_token_files
from searchrank.llm.tokenizing import TokenEncoder
from tests.llm.corpus import collect_by_key

TEXT_FRAGMENTS = [
    *"ab1.,$' \n\t\r\x1c\x85\xa0\u2003é×í\xadж😀",
    "  ",
    "'s",
    " the",
    "<|endoftext|>",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), min_size=1
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_default_tokenizer_path())


@pytest.mark.parametrize("bits", range(1, 33))
def test_ids_are_packed_least_significant_bit_first(bits):
    ids = np.r_[
        np.random.default_rng(bits).integers(1 << bits, size=20), (1 << bits) - 1
    ]
    packed = pack(ids, bits)
    expected = sum(int(value) << bits * i for i, value in enumerate(ids))
    assert packed == expected.to_bytes(3 * bits, "little")
    assert unpack(packed, bits)[:21].tolist() == ids.tolist()
    assert get_bit_width((1 << bits) - 1) == bits
    with pytest.raises(ValueError, match="do not fit"):
        pack(ids + 1, bits)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder = TokenEncoder(path)
    reference_tokenizer = Tokenizer.from_file(path)

    @given(TEXTS_STRATEGY)
    @settings(deadline=None, max_examples=150)
    def assert_encodings_match(texts):
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [row.tolist() for row in encoder.encode(pa.array(texts))] == expected

    assert_encodings_match()


@pytest.mark.parametrize("memo_bytes", [0, 5_000, 1 << 20])
def test_cache_size_does_not_affect_token_ids(documents, tokenizer, memo_bytes):
    encoder = TokenEncoder(get_default_tokenizer_path(), memo_bytes)
    for text in (document["text"] or "" for document in documents):
        [ids] = encoder.encode(pa.array([text]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_files_contain_all_documents_in_order(
    spark, corpus_dir, documents, tokenizer, as_if_large
):
    rows_by_id = collect_by_key(packed_tokens(spark, corpus_dir))
    offset = 0
    assert len(rows_by_id) == len(documents)
    for document in sorted(documents, key=lambda row: row["doc_id"]):
        ids = [
            *tokenizer.encode(document["text"] or "", add_special_tokens=False).ids,
            2,
        ]
        checksum = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert tuple(rows_by_id[document["doc_id"]].values())[1:] == (
            offset,
            len(ids),
            checksum,
        )
        offset += len(ids)


def test_reads_any_token_range_across_blocks(spark, unruly_docs, tokenizer, tmp_path):
    output_dir = tmp_path / "with space"
    [entry] = write_token_files(
        unruly_docs, str(output_dir), get_default_tokenizer_path(), 70_000, 8
    ).collect()
    rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    texts = ["", "n o p", "a b c d e f", "a b c d e f", "g h i", "j k l m"]
    assert [row.doc_id for row in rows] == [None, None, 1, 1, 2, 2]
    assert [row.ids for row in rows] == [
        [*tokenizer.encode(text).ids, 70_000] for text in texts
    ]

    token_ids = [value for row in rows for value in row.ids]
    with open_file(str(output_dir / "tokens"), entry.file) as file:
        reader = PackedIdReader(file)
        assert reader.bits == 17
        for stop in range(len(token_ids) + 1):
            assert all(
                reader.read(start, stop).tolist() == token_ids[start:stop]
                for start in range(stop + 1)
            )


def test_empty_input_writes_no_files(no_docs):
    assert pack_tokens(no_docs).isEmpty()
