"""Score documents with a Brown class bigram model: P(word | previous) = P(class | previous class) * P(word | class).

A text is tokenized into words, with A to Z lower-cased, followed by an end token, which also serves
as the context of the first word. Exact counts for all training words are stored in a table that
grows with the corpus. A bounded number of frequent words are broadcast. The remaining words are
joined, with salting for hot keys: words that are rare in training but common in the scored text.

Every word that reaches a minimum count is clustered individually, with no limit on the number of such
words and regardless of whether it is broadcast or joined. The rest have too little context, so they
are grouped into suffix buckets and clustered together. This also gives out-of-vocabulary words a class.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    get,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tablegate.frames import nested_literal, materialize, temporary_table
from tablegate.joins import MAX_BROADCAST_ROWS, hot_keys, salted_join
from tablegate.llm.batches import (
    to_list_array,
    map_texts,
    iter_row_chunks,
    iter_text_chunks,
    limit_arrow_batch_size,
    encode_utf8,
)
from tablegate.llm.word_classes import Clustering, exchange_clustering
from tablegate.llm.words import TokenizedTexts

# Additive smoothing, applied to word counts, one unseen word per class, and class transition counts.
SMOOTHING_PRIOR = 0.5
# A word is frequent if it accounts for at least one in this many tokens, so frequent words take at most 32 MB.
MAX_FREQUENT_WORDS = 2**19
# Longer words are stored, shuffled and broadcast as digests.
MAX_WORD_BYTES = 64
NUM_SUFFIX_BUCKETS = 509

_SUFFIX_BYTES = 3
# A task merges and flushes its buffered per-chunk word counts once they reach this size.
_COUNT_BUFFER_BYTES = 8 * 1024 * 1024
_ENCODED_TEXT_SCHEMA = "n_tokens long, n_frequent long, log_counts double, path binary, rare array<struct<place:int,word:binary>>"
# monotonically_increasing_id() is the partition id times this value, plus the row's index within the partition.
_IDS_PER_PARTITION = 2**33


@dataclass(frozen=True)
class Lexicon:
    """A broadcast table of ``frequent`` words (``word``, ``n``) by descending count, and a DataFrame of ``rare`` words.

    Clustering unit 0 is the end token, followed by ``NUM_SUFFIX_BUCKETS`` suffix buckets and then the ``solo_words``
    individually clustered words, by descending count. Individually clustered rare words have a non-null ``unit``.
    """

    frequent: Broadcast
    rare: DataFrame
    solo_words: int

    @property
    def units(self) -> int:
        return 1 + NUM_SUFFIX_BUCKETS + self.solo_words

    def read(
        self, docs: DataFrame, *passthrough_cols: str, class_of: Broadcast | None = None
    ) -> DataFrame:
        """Encode each ``text`` using the frequent words, and list its ``rare`` words with their positions.

        ``path`` holds each token's 32-bit unit id, or its class if ``class_of`` is given. ``log_counts`` is the
        sum of the log10 smoothed counts. Both treat all rare words as unseen. ``passthrough_cols`` are retained.
        """
        frequent = self.frequent
        num_solo_words = self.solo_words

        def encode_chunk(texts: list[bytes]) -> dict:
            words = TokenizedTexts(texts, lower=True)
            codes, distinct = _spellings(words)
            ranks = (
                pc.index_in(distinct, frequent.value["word"].cast(distinct.type))
                .fill_null(-1)
                .to_numpy()
            )
            unit_ids = np.where(
                (ranks >= 0) & (ranks < num_solo_words),
                1 + NUM_SUFFIX_BUCKETS + ranks,
                1 + _hash_suffixes(distinct),
            )
            labels = (
                unit_ids.astype(np.int32)
                if class_of is None
                else class_of.value[unit_ids]
            )
            token_labels = np.insert(labels[codes], words.first[1:], 0)
            log_counts = np.log10(
                np.append(frequent.value["n"].to_numpy(), 0)[ranks] + SMOOTHING_PRIOR
            )
            rare_indices = np.flatnonzero(ranks[codes] < 0)
            rare_counts = np.bincount(words.owner[rare_indices], minlength=len(texts))
            rare_words = pa.StructArray.from_arrays(
                [words.positions(rare_indices), distinct.take(codes[rare_indices])],
                ["place", "word"],
            )
            return {
                "n_tokens": words.counts + 1,
                "n_frequent": words.counts - rare_counts,
                "log_counts": words.sum_by_text(log_counts[codes]),
                "path": [
                    sequence.tobytes()
                    for sequence in np.split(
                        token_labels, np.cumsum(words.counts + 1)[:-1]
                    )
                ],
                "rare": to_list_array(rare_counts, rare_words),
            }

        encoded_docs = docs.select(
            *passthrough_cols,
            map_texts(encode_chunk, _ENCODED_TEXT_SCHEMA, "text").alias("reading"),
        )
        return encoded_docs.select(*passthrough_cols, "reading.*").withColumn(
            "row_no", monotonically_increasing_id()
        )


@dataclass(frozen=True)
class ClassBigramModel:
    """``vocabulary`` holds each training ``word`` and its count ``n``; ``class_words`` is the vocabulary size per class."""

    vocabulary: DataFrame
    lexicon: Lexicon
    clustering: Clustering
    class_words: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        classes: int = 64,
        min_solo_count: int = 20,
        sweeps: int = 3,
        max_frequent_words: int = MAX_FREQUENT_WORDS,
    ) -> ClassBigramModel:
        """Fit the model on all tokens in the ``text`` column of ``docs``. Rows are not deduplicated.

        Words that occur at least ``min_solo_count`` times are clustered individually. ``max_frequent_words``
        only controls which words are broadcast and which are joined; it does not affect the model.
        Empty input produces an empty vocabulary and uniform class probabilities.
        """
        texts = docs.select(encode_utf8().alias("text"))
        word_counts = texts.mapInArrow(_count_words, "word binary, ending int, n long")
        with limit_arrow_batch_size(docs.sparkSession):
            vocabulary = materialize(
                word_counts.groupBy("word", "ending").agg(F.sum("n").alias("n")),
                "vocabulary",
                free_shuffles=True,
            )
        has_own_unit = col("n") >= min_solo_count
        suffix_stats = vocabulary.groupBy("ending").agg(
            count_if(~has_own_unit).alias("words"), F.sum("n").alias("n")
        )
        suffix_stats = suffix_stats.toArrow()
        total_words = int(suffix_stats["n"].to_numpy().sum())
        is_frequent = col("n") >= total_words / max_frequent_words
        frequent = (
            vocabulary.where(is_frequent)
            .toArrow()
            .sort_by([("n", "descending"), ("word", "ascending")])
        )
        num_broadcast_units = frequent.filter(pc.field("n") >= min_solo_count).num_rows
        rare = vocabulary.where(~is_frequent).select("word", "n")
        rare_units, num_joined_units = _assign_unit_ids(
            rare.where(has_own_unit), 1 + NUM_SUFFIX_BUCKETS + num_broadcast_units
        )
        lexicon = Lexicon(
            docs.sparkSession.sparkContext.broadcast(frequent),
            rare_units.unionByName(rare.where(~has_own_unit), allowMissingColumns=True),
            num_broadcast_units + num_joined_units,
        )

        with limit_arrow_batch_size(docs.sparkSession), ExitStack() as stack:
            sequences = lexicon.read(texts)
            if num_joined_units:
                joined = _join_rare_words(
                    stack.enter_context(temporary_table(sequences)),
                    rare_units,
                    num_joined_units,
                )
                sequences = joined.select(
                    _map_sequences(np.ndarray.tobytes, "binary").alias("path")
                )
                sequences = stack.enter_context(temporary_table(sequences))
            clustering = exchange_clustering(
                sequences.select("path"), total_words, lexicon.units, classes, sweeps
            )

        suffix_classes = clustering.class_of[1 + suffix_stats["ending"].to_numpy()]
        words_per_class = np.bincount(
            suffix_classes, suffix_stats["words"].to_numpy(), classes
        )
        words_per_class = words_per_class + np.bincount(
            clustering.class_of[1 + NUM_SUFFIX_BUCKETS :], minlength=classes
        )
        return cls(vocabulary, lexicon, clustering, words_per_class)

    def classes_of(self, docs: DataFrame) -> DataFrame:
        """Return one row per input row, with its ``doc_id`` and the ``classes`` of the words in its ``text``."""
        classified = self._read_classes(
            docs,
            "classes",
            lambda sequence: sequence[:-1].astype(np.int32),
            "array<int>",
        )
        return classified.select("doc_id", "classes")

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each input row. The only input column retained is ``doc_id``, which may be null or duplicated.

        - ``n_tokens``, of which ``n_known`` occur in the training corpus of ``train_tokens`` tokens;
        - ``base_score``: the log10 probability of the text under a smoothed unigram baseline;
        - ``score``: its log10 probability under this model, and the per-token ``perplexity``.

        A null or empty text consists of just the end token, and long texts are not truncated. Duplicate
        rows get identical scores, and empty input returns no rows.
        """
        tokens_per_class = self.clustering.transitions.sum(axis=1)
        train_tokens = int(tokens_per_class.sum())
        vocab_size = self.class_words.sum() + (tokens_per_class[0] > 0)
        smoothed = self.clustering.transitions + SMOOTHING_PRIOR
        emission_totals = tokens_per_class + SMOOTHING_PRIOR * (self.class_words + 1)
        log_weights = np.log10(
            smoothed / smoothed.sum(axis=1, keepdims=True) / emission_totals
        )

        def score_class_sequence(sequence: np.ndarray) -> float:
            """Sum the log10 transition probabilities, minus the log10 denominators of the emission probabilities."""
            return (
                log_weights[0, sequence[0]]
                + log_weights[sequence[:-1], sequence[1:]].sum()
            )

        log_counts = (
            col("log_counts")
            + col("rare_gain")
            + float(np.log10(tokens_per_class[0] + SMOOTHING_PRIOR))
        )
        score = log_counts + col("log_classes")
        score_terms = self._read_classes(
            docs, "log_classes", score_class_sequence, "double"
        )
        return score_terms.select(
            "doc_id",
            "n_tokens",
            (
                col("n_frequent") + col("rare_known") + int(tokens_per_class[0] > 0)
            ).alias("n_known"),
            lit(train_tokens).cast("long").alias("train_tokens"),
            (
                log_counts
                - col("n_tokens")
                * float(np.log10(train_tokens + SMOOTHING_PRIOR * (vocab_size + 1)))
            ).alias("base_score"),
            score.alias("score"),
            F.pow(lit(10.0), -score / col("n_tokens")).alias("perplexity"),
        )

    def _read_classes(
        self, docs: DataFrame, output_col: str, func: Callable, return_type: str
    ) -> DataFrame:
        """Return each row's ``doc_id`` and encoding, plus ``func`` applied to its class sequence as ``output_col``."""
        class_of = docs.sparkSession.sparkContext.broadcast(self.clustering.class_of)
        with limit_arrow_batch_size(docs.sparkSession):
            encoded_docs = materialize(
                self.lexicon.read(docs, "doc_id", class_of=class_of), "readings"
            )
        joined = _join_rare_words(
            encoded_docs, self.lexicon.rare, int(self.class_words.sum())
        )
        return joined.withColumn(
            output_col, _map_sequences(func, return_type, class_of)
        )


def _join_rare_words(
    encoded_docs: DataFrame, vocabulary: DataFrame, max_vocab_size: int
) -> DataFrame:
    """Look up each document's rare words in ``vocabulary``, which has at most ``max_vocab_size`` rows.

    ``encoded_docs`` must be materialized, so that a task retry can't change ``row_no``. Adds ``rare_known``
    (the number of matches), ``rare_gain`` (their adjustment to ``log_counts``) and ``solo`` (the ``place``
    and ``unit`` of each individually clustered word).
    """
    # A shuffle hash join avoids sorting every occurrence but can't spill, so use it only if each task's build side is small.
    if max_vocab_size <= MAX_BROADCAST_ROWS * int(
        vocabulary.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ):
        vocabulary = vocabulary.hint("shuffle_hash")
    rare_words = encoded_docs.select("row_no", inline("rare"))
    hot_words = [bytes.fromhex(word) for word in hot_keys(rare_words, F.hex("word"))]
    # Decimal sums are order-independent. The cast is expensive, so it is done once per vocabulary word.
    gain = log10(1 + col("n") / SMOOTHING_PRIOR).cast("decimal(14,12)")
    rare_stats = (
        salted_join(
            rare_words, vocabulary.withColumn("gain", gain), "word", "inner", hot_words
        )
        # Skip map-side aggregation: a join task sees too few words per document to benefit from it.
        .repartition("row_no")
        .groupBy("row_no")
        .agg(
            count("*").alias("rare_known"),
            F.sum("gain").cast("double").alias("rare_gain"),
            collect_list(when(col("unit").isNotNull(), struct("place", "unit"))).alias(
                "solo"
            ),
        )
    )
    return encoded_docs.join(rare_stats, "row_no", "left").fillna(
        0, ["rare_known", "rare_gain"]
    )


def _assign_unit_ids(words: DataFrame, start_id: int) -> tuple[DataFrame, int]:
    """Assign consecutive ``unit`` ids from ``start_id`` by descending count. Also return the number of words."""
    ranked = words.orderBy(desc("n"), "word").withColumn(
        "id", monotonically_increasing_id()
    )
    ranked = materialize(ranked, "units", free_shuffles=True)
    partition_id = expr(f"int(id div {_IDS_PER_PARTITION})")
    partition_sizes = dict(ranked.groupBy(partition_id).count().collect())
    offsets = np.cumsum(
        [
            start_id,
            *(
                partition_sizes.get(index, 0)
                for index in range(max(partition_sizes, default=0))
            ),
        ]
    )
    unit_id = (
        get(nested_literal(offsets.tolist(), "array<long>"), partition_id)
        + col("id") % _IDS_PER_PARTITION
    )
    return ranked.select("word", "n", unit_id.cast("int").alias("unit")), sum(
        partition_sizes.values()
    )


def _map_sequences(
    func: Callable, return_type: str, class_of: Broadcast | None = None
) -> Column:
    """Return a column that applies ``func`` to each ``path`` after filling in the unit or class of its ``solo`` words."""
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def map_batches(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for sequences, overrides in batches:
            for rows, chunk in iter_text_chunks(sequences):
                positions, unit_ids = (
                    field.to_numpy() for field in overrides[rows].flatten().flatten()
                )
                new_labels = unit_ids if class_of is None else class_of.value[unit_ids]
                labels = np.frombuffer(bytearray().join(chunk), new_labels.dtype)
                offsets = np.cumsum([0, *map(len, chunk[:-1])]) // labels.itemsize
                labels[
                    np.repeat(
                        offsets, overrides[rows].value_lengths().fill_null(0).to_numpy()
                    )
                    + positions
                ] = new_labels
                yield pa.array(
                    [func(sequence) for sequence in np.split(labels, offsets[1:])],
                    arrow_type,
                )

    return arrow_udf(map_batches, data_type)("path", "solo")


def _spellings(words: TokenizedTexts) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode words like ``TokenizedTexts.encoded``, but replace long words with digests.

    A digest consists of a space (which no real word contains), the word's SHA-256 and its suffix.
    """
    codes, distinct = words.encoded()
    is_long = pc.greater(pc.binary_length(distinct), MAX_WORD_BYTES)
    if long_words := distinct.filter(is_long).to_pylist():
        digests = [
            b" " + hashlib.sha256(word).digest() + word[-_SUFFIX_BYTES:]
            for word in long_words
        ]
        distinct = pc.replace_with_mask(
            distinct, is_long, pa.array(digests, distinct.type)
        )
    return codes, distinct


def _hash_suffixes(words: pa.Array) -> np.ndarray:
    """Hash each word's suffix to a bucket id below ``NUM_SUFFIX_BUCKETS``."""
    suffixes = pc.binary_slice(words, -_SUFFIX_BYTES, 2**31 - 1).dictionary_encode()
    buckets = np.array(
        [
            int.from_bytes(suffix) % NUM_SUFFIX_BUCKETS
            for suffix in suffixes.dictionary.to_pylist()
        ],
        np.int32,
    )
    return buckets[suffixes.indices.to_numpy()]


def _concat_with_boundaries(words: TokenizedTexts, unit_ids: np.ndarray) -> np.ndarray:
    """Return the concatenated unit ids of all texts, with unit 0 before, between and after the texts."""
    return np.insert(unit_ids, words.first, 0)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for _, texts in iter_row_chunks(batches):
        codes, distinct = _spellings(TokenizedTexts(texts, lower=True))
        buffer.append((distinct, counts := np.bincount(codes)))
        buffer_bytes += distinct.nbytes + counts.nbytes
        if buffer_bytes >= _COUNT_BUFFER_BYTES:
            yield _merge_word_counts(buffer)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield _merge_word_counts(buffer)


def _merge_word_counts(
    partial_counts: list[tuple[pa.Array, np.ndarray]],
) -> pa.RecordBatch:
    """Merge per-chunk (distinct words, counts) pairs into one row per word, with its suffix bucket and total count."""
    words, counts = zip(*partial_counts)
    encoded = pa.concat_arrays(words).dictionary_encode()
    totals = np.bincount(encoded.indices.to_numpy(), np.concatenate(counts)).astype(
        np.int64
    )
    distinct = encoded.dictionary
    return pa.record_batch(
        {
            "word": distinct.cast(pa.binary()),
            "ending": _hash_suffixes(distinct),
            "n": totals,
        }
    )
