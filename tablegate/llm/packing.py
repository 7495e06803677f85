"""Pack documents into fixed-length training sequences using best-fit bin packing with conflicts.

Only documents longer than a sequence are split, as in Ding et al., "Fewer Truncations Improve Language
Modeling" (2024). Open bins are sorted by remaining capacity, and each tracks its sources and its
duplicate clusters in two bitmaps. The search starts at the fullest bin with enough capacity and scans
forward to the first one without a conflict. Pieces from the most frequent source are placed first,
since each needs a separate bin that other pieces can then fill; the rest follow in descending length.

Pieces are hash-partitioned by document into pools of bounded size, which are packed independently.
This spreads a frequent source or a large cluster across all pools. Duplicate rows are first
aggregated into a count, then distributed round-robin across the pools.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Hashable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    greatest,
    least,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    xxhash64,
)

from tablegate.frames import materialize
from tablegate.llm.batches import map_texts, encode_utf8
from tablegate.llm.words import TokenizedTexts

BIN_CAPACITY = 1024
PIECES_PER_POOL = 8192


def pack_documents(
    docs: DataFrame,
    capacity: int = BIN_CAPACITY,
    *,
    length: Column | None = None,
    source: Column | None = None,
    cluster: Column | None = None,
    per_source: int = 1,
    pool_size: int = PIECES_PER_POOL,
) -> DataFrame:
    """Pack all tokens of every row into bins of ``capacity`` tokens, with no repeated source or cluster in a bin.

    ``length`` is a row's token count and defaults to its word count plus one end token. ``source`` defaults
    to the column of that name, and ``cluster`` to a hash of the text. A null source or cluster never
    conflicts, so ``F.lit(None)`` disables either constraint. If a source has more pieces than the number of
    bins the tokens require, bins are underfilled unless ``per_source`` allows more of its pieces per bin.

    Returns one row per piece, dropping other input columns: ``doc_id``, ``text_hash``, ``source``,
    ``cluster``, the zero-based ``piece`` index, ``doc_offset``, ``n_tokens``, ``bin_id`` and
    ``bin_offset``. Bin ids are not contiguous. A null or empty text is a single end token, and a null or
    negative length produces an empty piece. Duplicate rows and rows with a null id are packed like any
    other. Ties are broken by smallest id and oldest bin, so the result is independent of partitioning.
    Empty input returns no rows.
    """
    if capacity < 1 or per_source < 1:
        raise ValueError(
            "A bin holds at least one token, and at least one piece of a source"
        )
    if length is None:
        length = map_texts(
            lambda texts: TokenizedTexts(texts).counts + 1, "long", "text"
        )
    doc_metadata = docs.select(
        "doc_id",
        xxhash64(encode_utf8()).alias("text_hash"),
        (col("source") if source is None else source).cast("string").alias("source"),
        (xxhash64(encode_utf8()) if cluster is None else cluster)
        .cast("string")
        .alias("cluster"),
        greatest(length.cast("long"), lit(0)).alias("length"),
    )
    pieces = materialize(
        doc_metadata.groupBy(*doc_metadata.columns)
        .agg(count("*").alias("copies"))
        .withColumn(
            "piece",
            expr(f"explode(sequence(0, int(greatest(length - 1, 0) div {capacity})))"),
        )
        .withColumn("doc_offset", col("piece").cast("long") * capacity)
        .withColumn("n_tokens", least(col("length") - col("doc_offset"), lit(capacity)))
        .drop("length"),
        "pieces",
    )
    num_pools = (pieces.agg(F.sum("copies")).first()[0] or 0) // pool_size + 1

    def pack_pool(pool: pa.Table) -> pa.Table:
        repeated_indices = np.repeat(
            np.arange(pool.num_rows), pool["copies"].to_numpy()
        )
        pool = _sort_for_packing(pool.drop_columns("copies").take(repeated_indices))
        items = zip(
            *(pool[name].to_pylist() for name in ("n_tokens", "source", "cluster"))
        )
        bin_indices, offsets = zip(*pack_best_fit(items, capacity, per_source))
        base_bin_id = pool["pool"][0].as_py() << 32
        assignments = pool.append_column(
            "bin_id",
            pa.array(
                [base_bin_id + bin_index for bin_index in bin_indices], pa.int64()
            ),
        )
        return assignments.append_column(
            "bin_offset", pa.array(offsets, pa.int64())
        ).drop_columns("pool")

    # Pools are small but CPU-intensive, so set the partition count to stop AQE from coalescing them into one task.
    num_partitions = max(
        docs.sparkSession.sparkContext.defaultParallelism, num_pools // 16
    )
    return (
        pieces.withColumn(
            "turn", expr(f"explode(sequence(0L, least(copies, {num_pools}) - 1))")
        )
        .withColumn(
            "pool",
            expr(
                f"(pmod(xxhash64(doc_id, text_hash, piece, source), {num_pools}) + turn) % {num_pools}"
            ),
        )
        .withColumn("copies", expr(f"(copies - turn - 1) div {num_pools} + 1"))
        .drop("turn")
        .repartition(num_partitions, "pool")
        .groupBy("pool")
        .applyInArrow(
            pack_pool,
            f"{pieces.drop('copies').schema.toDDL()}, bin_id long, bin_offset long",
        )
    )


def with_piece_texts(
    assignments: DataFrame, docs: DataFrame, capacity: int = BIN_CAPACITY
) -> DataFrame:
    """Add the ``text`` of each piece that ``pack_documents`` produced from ``docs`` with the default length.

    Texts are split at the start of a word, so concatenating a document's pieces reproduces its text exactly.
    """

    def split_texts(texts: list[bytes]) -> list[list[bytes]]:
        words, pieces = TokenizedTexts(texts), []
        for index, text in enumerate(texts):
            token_starts = (
                words.starts[words.first[index] : words.first[index + 1]]
                - words.offsets[index]
            )
            boundaries = [0, *token_starts[capacity::capacity].tolist(), len(text)]
            end_token_piece = (
                [b""] if len(token_starts) and len(token_starts) % capacity == 0 else []
            )
            pieces.append(
                [text[start:stop] for start, stop in pairwise(boundaries)]
                + end_token_piece
            )
        return pieces

    piece_texts = docs.select(
        col("doc_id").alias("own_id"),
        xxhash64(encode_utf8()).alias("own_hash"),
        posexplode_outer(map_texts(split_texts, "array<binary>", "text")).alias(
            "own_piece", "bytes"
        ),
    )
    # Duplicate rows produce identical pieces, so deduplicate on the join key.
    piece_texts = piece_texts.repartition(
        "own_id", "own_hash", "own_piece"
    ).dropDuplicates(["own_id", "own_hash", "own_piece"])
    joined = assignments.join(
        piece_texts,
        expr("doc_id <=> own_id AND text_hash = own_hash AND piece = own_piece"),
    )
    return joined.select(
        *assignments.columns, col("bytes").cast("string").alias("text")
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate ``with_piece_texts`` output by ``bin_id`` into ``n_tokens`` and ordered ``doc_ids`` and ``texts``."""
    sorted_pieces = sort_array(collect_list(struct("bin_offset", "doc_id", "text")))
    bins = pieces.groupBy("bin_id").agg(
        F.sum("n_tokens").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    return bins.selectExpr(
        "bin_id", "n_tokens", "pieces.doc_id AS doc_ids", "pieces.text AS texts"
    )


def pack_best_fit(
    items: Iterable[tuple[int, Hashable, Hashable]], capacity: int, per_source: int = 1
) -> Iterator[tuple[int, int]]:
    """Assign each (size, source, cluster) to the best-fitting conflict-free bin, yielding its bin index and offset.

    Each source has ``per_source`` bits in a bin's bitmap. Each piece sets the next bit, and the last signals a conflict.
    """
    source_bits, cluster_bits = {None: 0}, {None: 0}
    # Entries are (remaining capacity, bin index, source bitmap, cluster bitmap).
    open_bins: list[tuple[int, int, int, int]] = []
    num_bins = 0
    for size, source, cluster in items:
        source_bit = source_bits.setdefault(source, 1 << per_source * len(source_bits))
        last_source_bit = source_bit << (per_source - 1)
        cluster_bit = cluster_bits.setdefault(cluster, 1 << len(cluster_bits))
        for position in range(bisect_left(open_bins, (size,)), len(open_bins)):
            remaining, bin_index, source_mask, cluster_mask = open_bins[position]
            if not (source_mask & last_source_bit or cluster_mask & cluster_bit):
                del open_bins[position]
                break
        else:
            remaining = capacity
            bin_index = num_bins
            source_mask = 0
            cluster_mask = 0
            num_bins += 1
        yield bin_index, capacity - remaining
        if remaining > size:
            insort(
                open_bins,
                (
                    remaining - size,
                    bin_index,
                    source_mask | (source_mask + source_bit),
                    cluster_mask | cluster_bit,
                ),
            )


def _sort_for_packing(pool: pa.Table) -> pa.Table:
    tie_breakers = [
        (name, "ascending")
        for name in ("doc_id", "piece", "text_hash", "source", "cluster")
    ]
    pool = pool.sort_by([("n_tokens", "descending"), *tie_breakers])
    sources = pool["source"].to_pylist()
    top_source = dict(
        Counter(source for source in sources if source is not None).most_common(1)
    )
    return pool.take(
        sorted(range(len(sources)), key=lambda index: sources[index] not in top_source)
    )
