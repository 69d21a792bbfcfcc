"""Byte-pair encoding and decoding with the vocabulary of a ``tokenizer.json`` file.

The ids are those that the ``tokenizers`` library gives without added special tokens, truncation or
padding. The file's own normalizer and pre-tokenizer cut the text into pieces, because their Unicode
tables are part of the format. The merging is done here, by the segment trees of
:mod:`cabstand.llm.merges`, and so is the decoding.

Both directions are narrow maps. A task encodes each different word once and remembers a bounded number
of them. The file is read where the plan is built and travels with the tasks.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cabstand.llm import ragged
from cabstand.llm.batches import derive
from cabstand.llm.columns import text_or_empty
from cabstand.llm.merges import MergeTable

TOKEN_ID_DTYPE = np.dtype("<u4")
REMEMBERED_WORDS = 500_000
# In scripts without spaces a word is a whole paragraph, so an entry limit alone would not bound memory.
MAX_CACHED_WORD_LENGTH = 64
_SLICE_BYTES = 4 << 20
_WORD_BATCH_SIZE = 1 << 15
_ENCODED_SCHEMA = "n_tokens long, token_ids binary"


def encode(
    docs: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns, ``n_tokens``, and ``token_ids`` packed as little-endian uint32.

    Special tokens in the text are encoded as their ids. Null is treated as empty text and produces no
    tokens. There is no limit on text or word length. Rows are encoded independently, so duplicate
    rows and null ids are preserved. Empty input produces empty output.
    """
    cache: dict[str, bytes] = {}

    def tokenize(texts: pa.Array) -> list:
        ids = vocabulary.encode(texts, cache)
        return [_count_tokens(ids), ids]

    return derive(
        docs,
        keep,
        [F.make_valid_utf8(text_or_empty())],
        tokenize,
        _ENCODED_SCHEMA,
        _SLICE_BYTES,
    )


def decode(
    encoded: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and the ``decoded`` text of ``token_ids``, including special tokens.

    A byte-level decoder restores the text. If the tokenizer file has no decoder, the raw vocabulary
    tokens are joined with spaces. Unknown ids are skipped, and null decodes to an empty string.
    """
    ids = F.coalesce("token_ids", F.lit(b""))
    decoded = derive(
        encoded,
        keep,
        [ids],
        lambda packed: [vocabulary.decode(packed)],
        "decoded binary",
    )
    return _cast_decoded_to_string(decoded)


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the output columns of both :func:`encode` and :func:`decode` in a single pass.

    This uses one Python worker per task. Chaining the functions would use two, each with a vocabulary.
    """
    cache: dict[str, bytes] = {}

    def encode_and_decode(texts: pa.Array) -> list:
        ids = vocabulary.encode(texts, cache)
        return [_count_tokens(ids), ids, vocabulary.decode(ids)]

    text = F.make_valid_utf8(text_or_empty())
    return _cast_decoded_to_string(
        derive(
            docs,
            keep,
            [text],
            encode_and_decode,
            f"{_ENCODED_SCHEMA}, decoded binary",
            _SLICE_BYTES,
        )
    )


def _count_tokens(packed: pa.Array) -> np.ndarray:
    return (
        pc.binary_length(packed).to_numpy().astype(np.int64) // TOKEN_ID_DTYPE.itemsize
    )


def _cast_decoded_to_string(df: DataFrame) -> DataFrame:
    return df.withColumn("decoded", F.make_valid_utf8(F.col("decoded").cast("string")))


class Vocabulary:
    """A byte-level BPE tokenizer loaded from a file. Pieces must not span the space before a word."""

    def __init__(self, path: str | Path) -> None:
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_spec(spec)
        model, ids = spec["model"], spec["model"]["vocab"]
        tokenizer = Tokenizer.from_str(
            json.dumps({**spec, "model": {**model, "vocab": {}, "merges": []}})
        )
        self.normalizer = tokenizer.normalizer
        self.pre_tokenizer = tokenizer.pre_tokenizer

        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        rows = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        self.merges = MergeTable(np.array(rows, np.int64).reshape(-1, 3))
        # Token ids indexed by byte-alphabet code point: row 0 within a piece, row 1 at the end of a piece.
        alphabet = _build_byte_alphabet()
        suffix = model.get("end_of_word_suffix") or ""
        self.letter_ids = np.full((2, ord(max(alphabet)) + 1), -1)
        for char in alphabet:
            self.letter_ids[:, ord(char)] = ids.get(char, -1), ids.get(
                char + suffix, -1
            )

        self.special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self.special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        token_to_id = ids | self.special_ids
        token_bytes: list[bytes | None] = [None] * (max(token_to_id.values()) + 1)
        for token, token_id in token_to_id.items():
            is_byte_level = spec["decoder"] and alphabet.keys() >= set(token)
            token_bytes[token_id] = (
                bytes(map(alphabet.get, token)) if is_byte_level else token.encode()
            )
        self.spellings = pa.array(token_bytes, pa.binary())
        self.separator = b"" if spec["decoder"] else b" "

    def encode(self, texts: pa.Array, cache: dict[str, bytes]) -> pa.Array:
        """Return packed token ids for each text. ``cache`` holds short words and is updated in place."""
        data, text_offsets = ragged.from_arrow(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        words = ragged.to_arrow(data, word_offsets).dictionary_encode()
        unique_words = (
            words.dictionary.view(pa.large_string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

        if len(cache) > REMEMBERED_WORDS:
            cache.clear()
        uncached_words = [word for word in unique_words if word not in cache]
        for batch in batched(uncached_words, _WORD_BATCH_SIZE):
            cache.update(zip(batch, self._encode_words(batch), strict=True))

        packed = pa.array(
            [cache[word] for word in unique_words], pa.large_binary()
        ).take(words.indices)
        for word in uncached_words:
            if len(word) > MAX_CACHED_WORD_LENGTH:
                del cache[word]
        ids, id_offsets = ragged.from_arrow(packed)
        return ragged.to_arrow(
            ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]
        ).cast(pa.binary())

    def decode(self, packed: pa.Array) -> pa.Array:
        """Decode each sequence of packed token ids to bytes."""
        data, byte_offsets = ragged.from_arrow(packed)
        ids = data.view(TOKEN_ID_DTYPE)
        tokens = self.spellings.take(pa.array(ids, mask=ids >= len(self.spellings)))
        is_known = tokens.is_valid().to_numpy(zero_copy_only=False)
        offsets = ragged.lengths_to_offsets(is_known)[
            byte_offsets // TOKEN_ID_DTYPE.itemsize
        ].astype(np.int32)
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens.drop_null()), self.separator
        )

    def _encode_words(self, words: Sequence[str]) -> list[bytes]:
        """Split words on special tokens and encode the segments between them separately."""
        if not self.special.search(" ".join(words)):
            return self._encode_plain(words)
        splits = [self.special.split(word) for word in words]
        plain_parts = list({part for split in splits for part in split[::2]})
        packed = dict(zip(plain_parts, self._encode_plain(plain_parts), strict=True))
        packed |= {
            token: np.array(token_id, TOKEN_ID_DTYPE).tobytes()
            for token, token_id in self.special_ids.items()
        }
        return [b"".join(map(packed.get, split)) for split in splits]

    def _encode_plain(self, words: Sequence[str]) -> list[bytes]:
        normalized = (
            map(self.normalizer.normalize_str, words) if self.normalizer else words
        )
        pieces, word_offsets = [], [0]
        for split in map(self.pre_tokenizer.pre_tokenize_str, normalized):
            pieces += [piece for piece, _ in split]
            word_offsets.append(len(pieces))
        code_points = np.frombuffer("".join(pieces).encode("utf-32-le"), "<u4")
        offsets = ragged.lengths_to_offsets(np.fromiter(map(len, pieces), np.int64))

        is_piece_end = np.zeros(len(code_points), np.int64)
        is_piece_end[offsets[1:] - 1] = 1
        symbols = self.letter_ids[is_piece_end, code_points]
        ids, offsets = self.merges.apply(
            symbols[symbols >= 0], ragged.lengths_to_offsets(symbols >= 0)[offsets]
        )

        packed = ids.astype(TOKEN_ID_DTYPE).tobytes()
        byte_offsets = offsets[word_offsets] * TOKEN_ID_DTYPE.itemsize
        return [packed[start:end] for start, end in pairwise(byte_offsets.tolist())]


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of spaces known not to be inside a whitespace run."""
    is_visible = np.pad((data > 0x20) & (data < 0x7F), 1)
    is_boundary = np.append((data == 0x20) & (is_visible[:-2] | is_visible[2:]), True)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _build_byte_alphabet() -> dict[str, int]:
    """Map characters to bytes. Visible Latin-1 maps to itself; other bytes use U+0100 onwards."""
    visible = [byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(256 + i): byte for i, byte in enumerate(remapped)
    }


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    last_pre_tokenizer = (spec["pre_tokenizer"] or {}).get(
        "pretokenizers", [spec["pre_tokenizer"] or {}]
    )[-1]
    unsupported_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    checks = {
        "a model other than BPE": model.get("type") != "BPE",
        "pieces that are not byte-level": last_pre_tokenizer.get("type") != "ByteLevel",
        "add_prefix_space": last_pre_tokenizer.get("add_prefix_space"),
        "a decoder that is not byte-level": spec["decoder"]
        and spec["decoder"]["type"] != "ByteLevel",
        "added tokens that depend on their surroundings": any(
            token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            or (token["normalized"] and spec["normalizer"])
            or " " in token["content"]
            for token in spec["added_tokens"]
        ),
        **{option: model.get(option) for option in unsupported_options},
    }
    if found := [feature for feature, is_present in checks.items() if is_present]:
        raise ValueError(
            f"the tokenizer file needs what is not supported: {', '.join(found)}"
        )
