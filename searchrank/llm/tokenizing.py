"""Batch text tokenization backed by the ``tokenizers`` library."""

import os
import re
from array import array
from itertools import batched
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from searchrank.llm.text import RaggedArray

_CACHE_SCHEMA = pa.schema({"piece": pa.binary(), "ids": pa.binary()})
_ENCODE_BATCH_SIZE = 32

# ASCII punctuation, excluding the characters used in special tokens.
_PUNCTUATION = "".join(char for char in punctuation if char not in "<|>[]_/")
_IS_PUNCTUATION = np.isin(np.arange(256), list(_PUNCTUATION.encode()))
_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))
# UTF-8 continuation bytes of the accented letters whose lead byte is 0xC3.
_IS_ACCENTED_LAST_BYTE = np.isin(
    np.arange(256),
    [chr(code).encode()[1] for code in range(0xC0, 0x100) if chr(code).isalpha()],
)
_IS_BLANK = np.isin(np.arange(256), list(b" \n"))
# Bytes that can end a UTF-8 encoded whitespace character.
_IS_WHITESPACE_LAST_BYTE = np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)
# Matches a Latin, Greek or Cyrillic word, which the byte-level pre-tokenizer does not split.
_PLAIN_WORD_RE = re.compile(
    f" ?[{''.join(filter(str.isalpha, map(chr, range(0x530))))}]+"
)
# Byte-level vocabularies map space and non-printable bytes to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = {
    byte: 0x100 + index for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}


def _supports_presplitting(tokenizer: Tokenizer) -> bool:
    """Return whether every :func:`_find_piece_starts` offset is always a token boundary."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not getattr(tokenizer.model, "dropout", None)
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and not any(
            set(token.content) & set(f" \n{_PUNCTUATION}") for token in added_tokens
        )
    )


def _find_piece_starts(text_bytes: RaggedArray) -> np.ndarray:
    """Return the byte offsets at which to split the texts into pieces.

    Splits occur at text boundaries, before a space, newline or punctuation mark that follows a
    word, and after a single newline that precedes a letter.
    """
    data = text_bytes.values
    split_offsets = np.flatnonzero((_IS_BLANK | _IS_PUNCTUATION).take(data[2:-1])) + 2
    prev_bytes = data[split_offsets - 1]
    after_letter = _IS_LETTER[prev_bytes] | _IS_ACCENTED_LAST_BYTE[prev_bytes] & (
        data[split_offsets - 2] == 0xC3
    )
    split_offsets = split_offsets[
        after_letter
        | _IS_BLANK[data[split_offsets]] & ~_IS_WHITESPACE_LAST_BYTE[prev_bytes]
    ]
    line_starts = split_offsets[data[split_offsets] == ord("\n")] + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    for offsets in (
        split_offsets,
        line_starts[_IS_LETTER[data[line_starts]]],
        text_bytes.offsets,
    ):
        is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class TokenEncoder:
    """Encode texts exactly as the tokenizer at ``path`` does, without truncation or special tokens.

    For byte-level tokenizers, texts are pre-split at known token boundaries and the pieces are
    deduplicated before tokenization. This is several times faster because most words repeat.
    Up to ``max_cache_bytes`` of pieces and their token ids are cached across batches.
    """

    def __init__(self, path: str, max_cache_bytes: int = 32 << 20):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_piece = _supports_presplitting(self._tokenizer)
        self._memo = _CACHE_SCHEMA.empty_table()
        self._memo_room = max_cache_bytes
        self.greatest_id = max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> RaggedArray:
        if not self._by_piece:
            return _concat_id_buffers(self._library_ids(texts.to_pylist()))
        text_bytes = RaggedArray.from_binary(texts)
        starts = _find_piece_starts(text_bytes)
        pieces = RaggedArray(text_bytes.values, starts).to_binary().dictionary_encode()
        ids = RaggedArray.from_binary(
            self._piece_ids(pieces.dictionary).take(pieces.indices), np.uint32
        )
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(starts, text_bytes.offsets)]
        )

    def _piece_ids(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of the distinct ``pieces``, tokenizing only the cache misses."""
        indices = pc.index_in(self._memo["piece"], pieces)
        cached_ids = self._memo["ids"].filter(indices.is_valid())
        hit_indices = indices.drop_null()
        miss_indices = np.delete(np.arange(len(pieces)), hit_indices.to_numpy())
        new_pieces = pieces.take(miss_indices)
        new_ids = pa.array(self._new_ids(new_pieces.cast(pa.string())), pa.binary())
        if (
            len(new_pieces)
            and (size := new_pieces.nbytes + new_ids.nbytes) <= self._memo_room
        ):
            self._memo = pa.concat_tables(
                [self._memo, pa.table([new_pieces, new_ids], schema=_CACHE_SCHEMA)]
            )
            self._memo_room -= size
        order = np.argsort(np.r_[hit_indices.to_numpy(), miss_indices])
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(order)

    def _new_ids(self, new_pieces: pa.Array) -> list[bytes]:
        pieces = new_pieces.to_numpy(zero_copy_only=False)
        tokenize = self._tokenizer.model.tokenize
        ids, fallback_indices = [b""] * len(pieces), []
        for index, piece in enumerate(pieces):
            if _PLAIN_WORD_RE.fullmatch(piece):
                byte_level_text = (
                    piece.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)
                )
                ids[index] = array(
                    "I", [token.id for token in tokenize(byte_level_text)]
                ).tobytes()
            else:
                fallback_indices.append(index)
        for index, piece_ids in zip(
            fallback_indices, self._library_ids(pieces[fallback_indices].tolist())
        ):
            ids[index] = piece_ids
        return ids

    def _library_ids(self, texts: list[str]) -> list[bytes]:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return [
            array("I", encoding.ids).tobytes()
            for batch in batched(texts, _ENCODE_BATCH_SIZE)
            for encoding in self._tokenizer.encode_batch_fast(
                list(batch), add_special_tokens=False
            )
        ]


def _concat_id_buffers(buffers: list[bytes]) -> RaggedArray:
    lengths = np.fromiter(map(len, buffers), np.int64, len(buffers)) // 4
    return RaggedArray.from_lengths(
        np.frombuffer(b"".join(buffers), np.uint32), lengths
    )
