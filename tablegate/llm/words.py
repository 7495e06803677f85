"""The words of many texts as flat arrays, for use inside tasks."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITESPACE = b" \t\n\v\f\r"

# The base of the rolling hash. It is odd, so it has an inverse modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 2**64)


class TokenizedTexts:
    """The words of some UTF-8 texts, numbered through all the texts in order.

    Word ``i`` is ``data[starts[i]:ends[i]]`` and belongs to text ``owner[i]``. Text ``t`` has
    ``counts[t]`` words, from number ``first[t]`` on, and begins at ``data[offsets[t]]``.
    """

    def __init__(
        self,
        texts: Sequence[bytes],
        separators: bytes = WHITESPACE,
        *,
        lower: bool = False,
    ) -> None:
        joined = b" ".join([b"", *texts, b""])
        self.data = joined.lower() if lower else joined
        in_word = np.frombuffer(
            self.data.translate(bytes(byte not in separators for byte in range(256))),
            bool,
        )
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)
        self.owner = np.repeat(np.arange(len(texts)), self.counts)
        self._encoded = None

    def __len__(self) -> int:
        return len(self.starts)

    def __getitem__(self, number: int) -> bytes:
        return self.data[self.starts[number] : self.ends[number]]

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Each word's index into the distinct words, and those."""
        if self._encoded is None:
            buffers = [
                None,
                pa.py_buffer(np.append(self._edges, len(self.data))),
                pa.py_buffer(self.data),
            ]
            words_and_gaps = pa.Array.from_buffers(
                pa.large_binary(), len(self._edges), buffers
            )
            self._encoded = words_and_gaps.take(
                np.arange(0, len(self._edges), 2)
            ).dictionary_encode()
        return self._encoded.indices.to_numpy(), self._encoded.dictionary

    def hashes(self, seed: int = 0) -> np.ndarray:
        """A 64-bit hash of each word."""
        codes, distinct = self.encoded()
        spellings = distinct.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, spellings, repeat(seed)),
            np.uint64,
            len(distinct),
        )[codes]

    def windows(self, length: int) -> np.ndarray:
        """The first word of every run of ``length`` words that lies within one text."""
        last_owner = self.owner[length - 1 :]
        return np.flatnonzero(self.owner[: len(last_owner)] == last_owner)

    def positions(self, numbers: np.ndarray) -> np.ndarray:
        """Where words stand in their own texts, from 0."""
        return numbers - self.first[self.owner[numbers]]

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """The total for each text of one value per word."""
        return np.bincount(self.owner, values, len(self.counts))


def rolling_hashes(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """The polynomial hash of ``length`` consecutive items from each start, at a cost that ignores the length."""
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.cumprod(np.full(len(hashes), _HASH_BASE, np.uint64)), out=sums[1:]
    )
    return (sums[starts + length] - sums[starts]) * np.cumprod(
        np.full(len(hashes), _INVERSE_HASH_BASE, np.uint64)
    )[starts]


def hash_to_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Deal 64-bit hashes evenly into buckets by their upper half, which leaves the lower half independent."""
    return ((hashes >> 32) * np.uint64(buckets) >> 32).view(np.int64)


def hashed_ngrams(
    words: TokenizedTexts, hashes: np.ndarray, order: int, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """The text and the bucket of every n-gram of up to ``order`` words, given a hash for each word."""
    owners = [words.owner]
    grams = [hashes]
    running = hashes
    for length in range(2, order + 1):
        running = running[:-1] * np.uint64(_HASH_BASE) + hashes[length - 1 :]
        starts = words.windows(length)
        owners.append(words.owner[starts])
        grams.append(running[starts])
    return np.concatenate(owners), hash_to_bucket(np.concatenate(grams), buckets)


def dense_ids(values: np.ndarray) -> np.ndarray:
    """Number the distinct values from 0, and give each item its value's number."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def is_in(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Like ``numpy.isin``, but by hashing instead of sorting."""
    return pc.is_in(pa.array(values), pa.array(wanted)).to_numpy(zero_copy_only=False)


def coverage_mask(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in a run of ``length`` from any start. Runs may stick out at either end."""
    opened = np.bincount(starts.clip(0, size), minlength=size + 1)
    closed = np.bincount((starts + length).clip(0, size), minlength=size + 1)
    return np.cumsum(opened - closed)[:size] > 0
