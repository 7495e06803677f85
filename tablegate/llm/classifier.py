"""Logistic regression over hashed word n-grams, trained with Follow-the-Regularized-Leader (FTRL).

The update is FTRL-Proximal from McMahan et al., "Ad Click Prediction: a View from the Trenches"
(2013), whose L1 term leaves most weights at exactly zero. Tasks train on separate shards of the
examples, and their optimizer states are averaged after every epoch.

Each text produces two sets of n-grams: one over its words and one over their word shapes. Shape
features help a small labeled set generalize to unseen words and languages.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from tablegate.frames import materialize
from tablegate.llm.batches import map_texts, iter_row_chunks, encode_utf8
from tablegate.llm.words import TokenizedTexts, hashed_ngrams

MAX_EXAMPLES = 20_000
# A task holds its shard's sparse vectors in memory, so shards are limited by both example count and text size.
EXAMPLES_PER_SHARD = 2_500
BYTES_PER_SHARD = 64 * 1024 * 1024

# State deltas are quantized to integer multiples of this value, so their sum does not depend on shard order.
_STATE_PRECISION = 2.0**-32
# A word shape encodes the classes of the first and last bytes, and whether the word repeats the previous one.
# Bytes in none of these classes are lowercase letters or parts of non-ASCII characters.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "\"'()-",
    string.punctuation,
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = np.array(
    [
        next((k for k, chars in enumerate(_BYTE_CLASSES, 1) if chr(b) in chars), 0)
        for b in range(256)
    ]
)
_SHAPE_HASHES = np.array(
    [
        xxhash.xxh3_64_intdigest(b"shape %d" % n)
        for n in range(2 * _NUM_BYTE_CLASSES**2)
    ],
    np.uint64,
)


@dataclass(frozen=True)
class HashedNgramFeatures:
    """N-grams of up to ``order`` words hashed into ``buckets`` columns, plus an intercept column that is always 1."""

    order: int = 2
    buckets: int = 2**18

    def of(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse feature matrix in COO format (rows, columns, values), sorted by row.

        Each value is the square root of its bucket's relative frequency in the text, so all texts have the same norm.
        """
        words = TokenizedTexts(texts)
        word_hashes = words.hashes()
        is_repeat = np.zeros(len(words), np.int64)
        bigram_starts = words.windows(2)
        is_repeat[bigram_starts + 1] = (
            word_hashes[bigram_starts] == word_hashes[bigram_starts + 1]
        )
        data = np.frombuffer(words.data, np.uint8)
        shapes = (
            is_repeat * _NUM_BYTE_CLASSES + _BYTE_TO_CLASS[data[words.starts]]
        ) * _NUM_BYTE_CLASSES + _BYTE_TO_CLASS[data[words.ends - 1]]

        num_features = self.buckets + 1
        flat_indices = [np.arange(len(texts)) * num_features + self.buckets]
        for hashes in (word_hashes, _SHAPE_HASHES[shapes]):
            text_indices, buckets = hashed_ngrams(
                words, hashes, self.order, self.buckets
            )
            flat_indices.append(text_indices * num_features + buckets)
        unique_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        rows, columns = np.divmod(unique_indices, num_features)
        frequencies = counts / np.bincount(rows, counts)[rows]
        return (
            rows,
            columns,
            np.where(columns == self.buckets, 1.0, np.sqrt(frequencies)),
        )


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal with per-coordinate learning rates ``alpha / (beta + sqrt(n))`` and L1 and L2 penalties.

    Its state is ``z``, the sum of adjusted gradients, and ``n``, the sum of squared gradients.
    """

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        thresholded_z = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded_z / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def update(
        self,
        z: np.ndarray,
        n: np.ndarray,
        columns: np.ndarray,
        values: np.ndarray,
        label: int,
    ) -> None:
        """Update ``z`` and ``n`` in place from one training example."""
        old_n = n[columns]
        weights = self.weights(z[columns], old_n)
        gradient = (_sigmoid((weights * values).sum()) - label) * values
        n[columns] = new_n = old_n + gradient**2
        z[columns] += (
            gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
        )


@dataclass(frozen=True)
class TextClassifier:
    """Binary text classifier with one broadcast weight per feature. Model size does not depend on the corpus."""

    weights: Broadcast
    features: HashedNgramFeatures

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        *,
        max_examples: int = MAX_EXAMPLES,
        examples_per_shard: int = EXAMPLES_PER_SHARD,
        bytes_per_shard: int = BYTES_PER_SHARD,
        epochs: int = 3,
        features: HashedNgramFeatures = HashedNgramFeatures(),
        optimizer: FtrlOptimizer = FtrlOptimizer(),
    ) -> TextClassifier:
        """Train on the ``text`` of labeled documents only. ``labels_df`` has columns ``doc_id`` and ``label`` (0 or 1).

        At most ``max_examples`` labels are used, sampled by the hash of their id.
        Null ids and invalid labels are ignored, conflicting labels resolve to 0, and duplicate rows
        count once. With no examples, every text scores 0.5. The weights do not depend on how the
        inputs are partitioned.
        """
        spark = docs_df.sparkSession
        sampled_labels_df = (
            labels_df.where(col("doc_id").isNotNull() & col("label").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.min("label").cast("int").alias("label"))
            .orderBy(xxhash64("doc_id"), "doc_id")
            .limit(max_examples)
        )
        labeled_df = docs_df.select("doc_id", encode_utf8().alias("text")).join(
            broadcast(sampled_labels_df), "doc_id"
        )
        examples_df = materialize(
            labeled_df.select(xxhash64("doc_id", "text").alias("key"), "label", "text"),
            "examples",
        )
        sizes_df = examples_df.select(
            "key", octet_length("text").alias("size")
        ).distinct()
        num_examples, total_bytes = sizes_df.agg(count("*"), F.sum("size")).first()
        num_shards = math.ceil(
            max(num_examples / examples_per_shard, (total_bytes or 0) / bytes_per_shard)
        )

        state = np.zeros((2, features.buckets + 1))
        for epoch in range(epochs if num_shards else 0):
            initial_state = spark.sparkContext.broadcast(state)
            sharded_df = examples_df.withColumn(
                "shard", pmod("key", lit(num_shards)).cast("int")
            )
            deltas = (
                sharded_df.repartitionById(num_shards, "shard")
                .groupBy("shard")
                .applyInArrow(
                    _make_shard_trainer(initial_state, features, optimizer, epoch),
                    "column long, z long, n long",
                )
                .groupBy("column")
                .agg(F.sum("z").alias("z"), F.sum("n").alias("n"))
                .toArrow()
            )
            state = state.copy()
            state[:, deltas["column"].to_numpy()] += (
                np.array([deltas["z"], deltas["n"]]) * _STATE_PRECISION / num_shards
            )
            initial_state.destroy()
        return cls(spark.sparkContext.broadcast(optimizer.weights(*state)), features)

    def probability(self, text: Column | str = "text") -> Column:
        """Predict the probability of label 1 from the full text. Null or empty text is scored by the intercept alone.

        The score is independent of other columns and rows, so duplicate texts get identical scores.
        """
        weights, features = self.weights, self.features

        def score(texts: list[bytes]) -> np.ndarray:
            rows, columns, values = features.of(texts)
            return _sigmoid(np.bincount(rows, weights.value[columns] * values))

        return map_texts(score, "double", text)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _make_shard_trainer(
    initial_state: Broadcast,
    features: HashedNgramFeatures,
    optimizer: FtrlOptimizer,
    epoch: int,
):
    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = {}
        for chunk, texts in iter_row_chunks(batches):
            rows, columns, values = features.of(texts)
            row_ends = np.cumsum(np.bincount(rows))
            chunk_examples = zip(
                np.split(columns, row_ends),
                np.split(values, row_ends),
                chunk["label"].to_pylist(),
            )
            examples.update(zip(chunk["key"].to_pylist(), chunk_examples))
        state = initial_state.value.copy()
        for key in sorted(
            examples, key=lambda key: xxhash.xxh3_64_intdigest(b"%d" % key, epoch)
        ):
            optimizer.update(*state, *examples[key])
        z, n = np.rint((state - initial_state.value) / _STATE_PRECISION).astype(
            np.int64
        )
        updated_columns = np.flatnonzero(z | n)
        yield pa.record_batch(
            {
                "column": updated_columns,
                "z": z[updated_columns],
                "n": n[updated_columns],
            }
        )

    return train_shard
