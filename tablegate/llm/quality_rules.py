"""Quality filtering: heuristics reject short or repetitive text, and a likelihood ratio rejects text unlike a trusted sample.

The ratio compares two multinomials over hashed n-grams, one fitted on trusted documents and one on
the raw corpus, as in Xie et al., "Data Selection for Language Models via Importance Resampling"
(2023). N-grams are extracted from words and, separately, from punctuation sequences, which signal
low-quality text in any language. Filtering is deterministic: it uses one threshold and no sampling.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tablegate.llm.batches import (
    map_texts,
    iter_row_chunks,
    encode_utf8,
    with_struct_fields,
)
from tablegate.llm.words import (
    WHITESPACE,
    TokenizedTexts,
    coverage_mask,
    dense_ids,
    hashed_ngrams,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOLS = b"#*$%&|<>"
# In nats per n-gram. Text similar to the trusted sample scores about 0, regardless of its share of the corpus.
MIN_LOG_RATIO = -1.0

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_NON_PUNCTUATION_BYTES = bytes(
    byte for byte in range(256) if chr(byte) not in string.punctuation
)
_QUALITY_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, kept boolean, log_ratio double"
)


@dataclass(frozen=True)
class LikelihoodRatio:
    """Log ratio of trusted to raw probability for each hash bucket of n-grams of up to ``order`` words."""

    log_ratios: np.ndarray
    order: int

    @classmethod
    def fit(
        cls,
        raw_df: DataFrame,
        trusted_df: DataFrame,
        *,
        order: int = 2,
        buckets: int = 2**18,
        prior: float = 1.0,
    ) -> LikelihoodRatio:
        """Fit the model on the ``text`` column of both DataFrames. Only per-bucket totals are collected to the driver.

        Additive smoothing adds ``prior`` to each bucket of the smaller corpus and a proportionally
        scaled count to the larger one, so an n-gram seen in neither is neutral. If either corpus
        has no words, all log ratios are 0.
        """
        texts_df = raw_df.select(
            encode_utf8().alias("text"), lit(0).alias("side")
        ).union(trusted_df.select(encode_utf8(), lit(1)))
        totals = (
            texts_df.mapInArrow(
                partial(_count_ngrams, order=order, buckets=buckets),
                "cell long, n long",
            )
            .groupBy("cell")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        counts = np.zeros((2, buckets))
        counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
        corpus_sizes = counts.sum(axis=1, keepdims=True)
        raw_counts, trusted_counts = (
            counts * (corpus_sizes.min() / corpus_sizes.clip(1)) + prior
        )
        return cls(np.log(trusted_counts / raw_counts), order)


def evaluate_quality(
    docs: DataFrame, model: LikelihoodRatio, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Add quality metrics and pass/fail flags to each document, without a shuffle.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``SYMBOLS``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text;
    - ``base_failed``: true if there are fewer than 50 words, or more than half are in repeated trigrams;
    - ``log_ratio``: the mean log ratio over all n-grams, or 0 if there are none;
    - ``kept``: true if ``base_failed`` is false and ``log_ratio`` is at least ``min_log_ratio``.

    Null or empty texts have counts of 0 and fail. Long texts are not truncated. Only ``text`` is
    read, so other columns may be null. Output columns overwrite existing columns of the same name.
    Duplicate rows get identical results, and empty input returns no rows.
    """
    return with_struct_fields(docs, _compute_quality_result(docs, model, min_log_ratio))


def filter_by_quality(
    docs: DataFrame, model: LikelihoodRatio, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, without adding or overwriting any columns."""
    return docs.where(_compute_quality_result(docs, model, min_log_ratio)["kept"])


def _compute_quality_result(
    docs: DataFrame, model: LikelihoodRatio, min_log_ratio: float
) -> Column:
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(model.log_ratios)
    order = model.order

    def evaluate_batch(texts: list[bytes]) -> dict:
        words = TokenizedTexts(texts)
        text_indices, bucket_ids = _extract_ngram_buckets(
            texts, words, order, len(broadcast_ratios.value)
        )
        ngram_counts = np.bincount(text_indices, minlength=len(texts))
        log_ratio = np.bincount(
            text_indices, broadcast_ratios.value[bucket_ids], len(texts)
        ) / ngram_counts.clip(1)
        repeat_counts = _count_repeat_words(words)
        base_failed = (words.counts < MIN_WORDS) | (
            100 * repeat_counts > MAX_REPEAT_PERCENT * words.counts
        )
        return {
            "n_words": words.counts,
            "word_chars": [
                len(text.translate(None, WHITESPACE + _CONTINUATION_BYTES))
                for text in texts
            ],
            "n_symbols": [
                len(text) - len(text.translate(None, SYMBOLS)) for text in texts
            ],
            "n_dup_lines": [_count_duplicate_lines(text) for text in texts],
            "n_repeat_words": repeat_counts,
            "base_failed": base_failed,
            "kept": ~base_failed & (log_ratio >= min_log_ratio),
            "log_ratio": log_ratio,
        }

    return map_texts(evaluate_batch, _QUALITY_RESULT_SCHEMA, "text")


def _extract_ngram_buckets(
    texts: list[bytes], words: TokenizedTexts, order: int, buckets: int
) -> np.ndarray:
    """Return a two-row array with the text index and hash bucket of every word and punctuation n-gram."""
    punctuation = TokenizedTexts(texts, _NON_PUNCTUATION_BYTES)
    return np.hstack(
        [
            hashed_ngrams(tokens, tokens.hashes(), order, buckets)
            for tokens in (words, punctuation)
        ]
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate n-gram counts by corpus and bucket, so even a frequent n-gram emits only one row per task."""
    counts = np.zeros(2 * buckets, np.int64)
    for chunk, texts in iter_row_chunks(batches):
        text_indices, bucket_ids = _extract_ngram_buckets(
            texts, TokenizedTexts(texts), order, buckets
        )
        counts += np.bincount(
            chunk["side"].to_numpy()[text_indices] * buckets + bucket_ids,
            minlength=len(counts),
        )
    nonzero_indices = np.flatnonzero(counts)
    yield pa.record_batch({"cell": nonzero_indices, "n": counts[nonzero_indices]})


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(WHITESPACE)]
    return len(lines) - len(set(lines))


def _count_repeat_words(words: TokenizedTexts) -> np.ndarray:
    token_ids, vocabulary = words.encoded()
    starts = words.windows(REPEAT_WINDOW)
    window_ids = words.owner[starts]
    for offset in range(REPEAT_WINDOW):
        window_ids = dense_ids(
            window_ids * len(vocabulary) + token_ids[starts + offset]
        )
    repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    return words.sum_by_text(
        coverage_mask(repeated_starts, REPEAT_WINDOW, len(words))
    ).astype(np.int64)
