"""Byte-level BPE encoding and decoding with a pretrained vocabulary in the ``tokenizer.json`` format.

Each word is merged using a list of its tokens and a parallel array with the merge rank of each
adjacent pair. Each step scans for the lowest rank, merges that pair and recomputes the two
neighboring ranks. This is fastest for short words but takes quadratic time, so long words
use a heap that produces the same merges.
"""

from __future__ import annotations

import heapq
import json
import os
import sys
import unicodedata
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers.pre_tokenizers import ByteLevel

from tablegate.llm.batches import to_list_array, map_texts

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# Byte-level pre-tokenization pattern. Merges never cross the word boundaries it defines.
WORD_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SHORT_WORD_BYTES = 128
WORD_CACHE_SIZE = 2**18

_NO_MERGE = sys.maxsize

MergeRanks = dict[tuple[int, int], int]


@dataclass(frozen=True)
class Tokenizer:
    """Column functions backed by a vocabulary that is broadcast once. None of them triggers a shuffle.

    Each reads one column and returns one value per row, independent of other columns and duplicate rows.
    """

    tables: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> Tokenizer:
        """Load a vocabulary file, by default from the ``TOKENIZER_DIR`` directory. Only the driver needs the file.

        Truncation and padding settings are ignored. Other settings that would change the token ids are rejected.
        """
        vocab_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        return cls(
            spark.sparkContext.broadcast(
                _parse_vocabulary(json.loads(vocab_path.read_text(encoding="utf-8")))
            )
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids without truncation. Null or empty text produces an empty array.

        No special tokens are added, but any that appear literally in the text map to their ids. Invalid
        UTF-8 bytes are replaced with U+FFFD.
        """
        codec = _Codec(self.tables)

        def encode_chunk(texts: list[bytes]) -> pa.Array:
            ids = [codec.encode(text) for text in texts]
            return to_list_array(
                [len(token_ids) for token_ids in ids],
                np.concatenate(ids).astype(np.int32),
            )

        return map_texts(encode_chunk, "array<int>", text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, including special tokens.

        Null and unknown ids are skipped, and a null array decodes to an empty string. Incomplete
        UTF-8 sequences are replaced with U+FFFD.
        """
        codec = _Codec(self.tables)

        @arrow_udf("string")
        def decode_batch(id_lists: pa.Array) -> pa.Array:
            texts = (
                codec.decode(row.values.drop_null().to_numpy()) if row.is_valid else ""
                for row in id_lists
            )
            return pa.array(texts, pa.string())

        return decode_batch(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in a single worker, returning a struct of the token ``ids`` and the ``decoded`` text.

        The ids are packed as little-endian unsigned 32-bit integers, matching the token file format.
        """
        codec = _Codec(self.tables)

        def encode_and_decode(texts: list[bytes]) -> dict:
            ids = [codec.encode(text) for text in texts]
            return {
                "ids": [token_ids.tobytes() for token_ids in ids],
                "decoded": [codec.decode(token_ids) for token_ids in ids],
            }

        return map_texts(encode_and_decode, "ids binary, decoded string", text)


def split_words(text: str) -> list[str]:
    """Pre-tokenize text into words using ``WORD_PATTERN``.

    Regex engines disagree on whether recently added Unicode characters are letters. The rare text
    that contains one falls back to the slower ``ByteLevel`` pre-tokenizer from ``tokenizers``.
    """
    if text.replace("\n", " ").isprintable() or "Cn" not in map(
        unicodedata.category, set(text)
    ):
        return WORD_PATTERN.findall(text)
    return [
        text[start:stop]
        for _, (start, stop) in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    ]


def merge_short_word(
    parts: list[int], ranks: MergeRanks, merged_ids: list[int]
) -> list[int]:
    """Apply BPE merges in place, lowest rank first and leftmost on ties. ``merged_ids`` is indexed by rank."""
    get_rank = ranks.get
    pair_ranks = [get_rank(pair, _NO_MERGE) for pair in pairwise(parts)]
    while pair_ranks and (min_rank := min(pair_ranks)) != _NO_MERGE:
        idx = pair_ranks.index(min_rank)
        parts[idx] = merged_id = merged_ids[min_rank]
        del parts[idx + 1], pair_ranks[idx]
        if idx > 0:
            pair_ranks[idx - 1] = get_rank((parts[idx - 1], merged_id), _NO_MERGE)
        if idx < len(pair_ranks):
            pair_ranks[idx] = get_rank((merged_id, parts[idx + 1]), _NO_MERGE)
    return parts


def merge_long_word(
    parts: list[int], ranks: MergeRanks, merged_ids: list[int]
) -> list[int]:
    """Return the same ids as ``merge_short_word`` in O(n log n), using a doubly linked list and a heap of pairs."""
    tokens = [None, *parts, None]
    prev_idx = list(range(-1, len(tokens) - 1))
    next_idx = list(range(1, len(tokens) + 1))
    heap = [
        (ranks[pair], idx) for idx, pair in enumerate(pairwise(tokens)) if pair in ranks
    ]
    heapq.heapify(heap)
    while heap:
        rank, idx = heapq.heappop(heap)
        right = next_idx[idx]
        if ranks.get((tokens[idx], tokens[right])) != rank:
            continue
        tokens[idx], tokens[right] = merged_ids[rank], None
        next_idx[idx], prev_idx[next_idx[right]] = next_idx[right], idx
        for left in (prev_idx[idx], idx):
            if (pair := (tokens[left], tokens[next_idx[left]])) in ranks:
                heapq.heappush(heap, (ranks[pair], left))
    return [token for token in tokens if token is not None]


class _Codec(dict):
    """Per-task encoder and decoder. Indexing by a word returns its packed token ids, which are cached for short words."""

    def __init__(self, tables: Broadcast) -> None:
        self.tables = tables

    def __missing__(self, word: str) -> bytes:
        tables = self.tables.value
        byte_ids = tables["byte_ids"]
        parts = [byte_ids[byte] for byte in word.encode()]
        is_short = len(parts) <= SHORT_WORD_BYTES
        ids = (merge_short_word if is_short else merge_long_word)(
            parts, tables["ranks"], tables["merged_ids"]
        )
        packed = pack(f"<{len(ids)}I", *ids)
        if len(self) == WORD_CACHE_SIZE:
            self.clear()
        if is_short:
            self[word] = packed
        return packed

    def encode(self, text: bytes) -> np.ndarray:
        special_tokens = self.tables.value["special"]
        packed = b"".join(
            (
                pack("<I", special_tokens[part])
                if part in special_tokens
                else b"".join(map(self.__getitem__, split_words(part)))
            )
            for part in self._special_pattern.split(text.decode(errors="replace"))
        )
        return np.frombuffer(packed, "<u4")

    def decode(self, ids: np.ndarray) -> str:
        valid_ids = ids[(ids >= 0) & (ids < len(self._spellings))]
        return b"".join(self._spellings[valid_ids].tolist()).decode(errors="replace")

    @cached_property
    def _special_pattern(self) -> regex.Pattern:
        longest_first = sorted(self.tables.value["special"], key=len, reverse=True)
        return regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

    @cached_property
    def _spellings(self) -> np.ndarray:
        return np.array(self.tables.value["spellings"], object)


def _parse_vocabulary(config: dict) -> dict:
    _require_plain_byte_level(config)
    vocab = config["model"]["vocab"]
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    ]
    special_tokens = {
        token["content"]: token["id"] for token in config.get("added_tokens", ())
    }
    byte_to_char = _bytes_to_unicode()
    char_to_byte = {char: byte for byte, char in enumerate(byte_to_char)}
    id_to_bytes = [b""] * (max([*vocab.values(), *special_tokens.values()]) + 1)
    for token, token_id in (vocab | special_tokens).items():
        id_to_bytes[token_id] = (
            token.encode()
            if token in special_tokens
            else bytes(map(char_to_byte.__getitem__, token))
        )
    return {
        "byte_ids": [vocab[char] for char in byte_to_char],
        "ranks": {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(merges)
        },
        "merged_ids": [vocab[left + right] for left, right in merges],
        "special": special_tokens,
        "spellings": id_to_bytes,
    }


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if printable, otherwise the next code point from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    fallback_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(fallback_code_points))
        for byte in range(256)
    ]


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported = (
        model.get("type") != "BPE",
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        config.get("normalizer"),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token.get(name)
            for token in config.get("added_tokens", ())
            for name in ("single_word", "lstrip", "rstrip")
        ),
    )
    if any(unsupported):
        raise ValueError(
            "Only plain byte-level BPE is supported: no normalizer, dropout, affixes or stripping"
        )
