"""Exact substring deduplication at the word level, using fixed-size blocks as anchors.

1. Split each text into non-overlapping blocks of half a window and index them. Every window
   contains a full block, so any duplicate of the window contains that block at some offset.
2. Probe the index with every block-length n-gram. A hit marks both the probe and the block.
3. Extend each hit left and right to the windows around it. Identical windows hash to the same
   bucket, where all but the earliest are duplicates. Hits are never compared pairwise, so the
   cost is linear, not quadratic, in the number of copies of a passage.
4. Merge overlapping or adjacent duplicate windows into maximal spans.

Steps 2 and 3 shuffle one entry per word in the worst case, so entries are packed into arrays, one
row per chunk of texts and bucket. Each chunk resolves its local duplicates first and emits each
key once, which prevents frequent passages from skewing a bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    octet_length,
    sort_array,
    struct,
)

from tablegate.frames import materialize
from tablegate.llm.batches import (
    to_list_array,
    map_texts,
    iter_row_chunks,
    unique_column_name,
    encode_utf8,
    with_struct_fields,
)
from tablegate.llm.words import (
    TokenizedTexts,
    hash_to_bucket,
    coverage_mask,
    dense_ids,
    is_in,
    rolling_hashes,
)

WINDOW_WORDS = 20
# The bucket count scales with corpus size, so that one bucket's entries always fit in a task.
TEXT_BYTES_PER_BUCKET = 16 * 1024 * 1024

_MAX_TASKS = 2**17
_CHUNK_BYTES = 2 * 1024 * 1024
# Entry roles: an indexed block, a key to look up, and a match already resolved within its chunk.
_BLOCK, _OPEN, _SETTLED = range(3)
_ANCHOR_SCHEMA = "bucket int, role int, doc_id array<long>, key array<int>"
_WINDOW_SCHEMA = (
    "bucket int, role int, doc_id array<long>, version array<int>, start array<int>,"
    " high array<long>, low array<long>"
)

Entries = dict[str, np.ndarray]


def find_duplicate_spans(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    bucket_bytes: int = TEXT_BYTES_PER_BUCKET,
) -> DataFrame:
    """Find the maximal spans covered by sequences of ``window`` words that also occur earlier.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same one.
    Windows are compared by a 128-bit fingerprint of their words. Returns one row per document with
    duplicates: ``doc_id``, ``version`` (the hash of its text) and ``spans``, whose ``start`` and
    exclusive ``end`` are zero-based word offsets.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    block = (window + 1) // 2
    texts_df = docs.select(
        col("doc_id").cast("long"), encode_utf8().alias("text")
    ).where("doc_id IS NOT NULL")
    text_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    buckets = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        text_bytes // bucket_bytes + 1,
    )

    anchors_df = texts_df.mapInArrow(
        partial(_emit_anchors, block=block, buckets=buckets), _ANCHOR_SCHEMA
    )
    hits_df = _apply_per_bucket(
        anchors_df, buckets, _probe_index, "doc_id long, key int"
    )
    hits_df = materialize(
        hits_df.groupBy("doc_id").agg(collect_list("key").alias("keys")),
        "hits",
        free_shuffles=True,
    )

    candidates_df = texts_df.join(hits_df, "doc_id").withColumn(
        "version", F.hash("text")
    )
    windows_df = candidates_df.mapInArrow(
        partial(_extend_hits, block=block, window=window, buckets=buckets),
        _WINDOW_SCHEMA,
    )
    spans_df = (
        _apply_per_bucket(
            windows_df,
            buckets,
            _find_duplicate_windows,
            "doc_id long, version int, start int",
        )
        .groupBy("doc_id", "version")
        .agg(sort_array(collect_list("start")).alias("starts"))
        .selectExpr(
            "doc_id",
            "version",
            f"""zip_with(
                    filter(starts, (s, i) -> coalesce(s > get(starts, i - 1) + {window}, true)),
                    filter(starts, (s, i) -> coalesce(get(starts, i + 1) > s + {window}, true)),
                    (opening, closing) -> named_struct('start', opening, 'end', closing + {window})
                ) AS spans""",
        )
    )
    return materialize(spans_df, "repeats", free_shuffles=True)


def remove_duplicate_spans(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    bucket_bytes: int = TEXT_BYTES_PER_BUCKET,
) -> DataFrame:
    """Add ``n_words``, ``n_removed``, ``removed_spans`` (see ``find_duplicate_spans``) and the deduplicated ``kept_text``.

    Duplicates are detected on the original input, so the first occurrence of a passage is always
    kept. Whitespace between kept words is preserved. Null texts and texts without duplicates are
    returned unchanged. Duplicate rows count as one document and are not deduplicated against each
    other. Different texts with the same id are ordered by hash. Rows with a null id cannot be
    ordered, so they are left unchanged and do not affect other rows. Texts are never truncated.
    Output columns overwrite existing columns of the same name, and empty input returns no rows.
    """
    duplicates_col = unique_column_name(docs, "found")
    duplicates_df = find_duplicate_spans(docs, window, bucket_bytes).select(
        struct("*").alias(duplicates_col)
    )
    join_condition = (col("doc_id") == col(duplicates_col)["doc_id"]) & (
        F.hash(encode_utf8()) == col(duplicates_col)["version"]
    )
    spans = coalesce(col(duplicates_col)["spans"], array())
    removal_col = unique_column_name(docs, "cut")
    joined_df = docs.join(duplicates_df, join_condition, "left").withColumn(
        removal_col,
        map_texts(
            _cut_spans, "n_words long, n_removed long, rest binary", "text", spans
        ),
    )
    result = struct(
        col(removal_col)["n_words"].alias("n_words"),
        col(removal_col)["n_removed"].alias("n_removed"),
        spans.alias("removed_spans"),
        coalesce(col(removal_col)["rest"].cast("string"), col("text")).alias(
            "kept_text"
        ),
    )
    return with_struct_fields(joined_df, result).drop(duplicates_col, removal_col)


def _apply_per_bucket(
    entries_df: DataFrame,
    buckets: int,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to one bucket at a time. Buckets are assigned round-robin rather than by hash to balance the tasks."""
    return (
        entries_df.repartitionById(min(buckets, _MAX_TASKS), "bucket")
        .groupBy("bucket")
        .applyInArrow(func, schema)
    )


def _emit_anchors(
    batches: Iterator[pa.RecordBatch], block: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Emit index blocks and probes. Keys are only 32 bits, since a false positive just costs an extra extension."""
    for chunk, texts in iter_row_chunks(batches, _CHUNK_BYTES):
        words = TokenizedTexts(texts)
        starts = words.windows(block)
        hashes = rolling_hashes(words.hashes(), starts, block)
        text_indices = words.owner[starts]
        entries = {
            "doc_id": chunk["doc_id"].to_numpy()[text_indices],
            "key": hashes.astype(np.int32),
        }
        ngram_ids = dense_ids(hashes)
        is_block = (
            np.bincount(ngram_ids, words.positions(starts) % block == 0)[ngram_ids] > 0
        )
        is_representative = _unique_mask(ngram_ids)
        for role, mask in (
            (_BLOCK, is_representative & is_block),
            (_OPEN, is_representative & ~is_block),
        ):
            yield _pack_entries(
                _take(entries, mask), role, hash_to_bucket(hashes[mask], buckets)
            )
        # Only one occurrence of each n-gram is looked up, so all occurrences of one repeated within the chunk count as hits.
        duplicate_indices = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
        local_hits = _take(
            entries,
            duplicate_indices[
                _unique_mask(
                    dense_ids(
                        ngram_ids[duplicate_indices] * len(texts)
                        + text_indices[duplicate_indices]
                    )
                )
            ],
        )
        yield _pack_entries(
            local_hits, _SETTLED, _bucket_by_doc_id(local_hits["doc_id"], buckets)
        )


def _probe_index(bucket: pa.Table) -> pa.Table:
    """Return probes that match a block, blocks that match a probe or another block, and chunk-local hits."""
    blocks, probes, local_hits = (
        _unpack_entries(bucket, role) for role in (_BLOCK, _OPEN, _SETTLED)
    )
    matched_probes = _take(probes, is_in(probes["key"], blocks["key"]))
    block_ids = dense_ids(blocks["key"])
    matched_blocks = _take(
        blocks,
        is_in(blocks["key"], matched_probes["key"])
        | (np.bincount(block_ids)[block_ids] > 1),
    )
    return pa.concat_tables(map(pa.table, (matched_probes, matched_blocks, local_hits)))


def _extend_hits(
    batches: Iterator[pa.RecordBatch], block: int, window: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Fingerprint every window whose first full block, as aligned in the original occurrence, could be a hit."""
    for chunk, texts in iter_row_chunks(batches, _CHUNK_BYTES):
        words = TokenizedTexts(texts)
        hashes = words.hashes()
        probe_starts = words.windows(block)
        probe_keys = words.owner[probe_starts] << 32 | rolling_hashes(
            hashes, probe_starts, block
        ).astype(np.uint32)
        hit_keys = chunk["keys"].flatten().to_numpy().astype(np.uint32)
        hit_text_indices = np.repeat(
            np.arange(len(texts)), chunk["keys"].value_lengths()
        )
        hit_starts = probe_starts[is_in(probe_keys, hit_text_indices << 32 | hit_keys)]

        starts = words.windows(window)
        starts = starts[
            coverage_mask(hit_starts - block + 1, block, len(words))[starts]
        ]
        first_occurrences, duplicates = _split_first_occurrences(
            {
                "doc_id": chunk["doc_id"].to_numpy()[words.owner[starts]],
                "version": chunk["version"].to_numpy()[words.owner[starts]],
                "start": words.positions(starts).astype(np.int32),
                "high": rolling_hashes(hashes, starts, window).view(np.int64),
                "low": rolling_hashes(words.hashes(seed=1), starts, window).view(
                    np.int64
                ),
            }
        )
        yield _pack_entries(
            first_occurrences,
            _OPEN,
            hash_to_bucket(first_occurrences["high"].view(np.uint64), buckets),
        )
        placeholder = np.zeros_like(duplicates["high"])
        yield _pack_entries(
            {**duplicates, "high": placeholder, "low": placeholder},
            _SETTLED,
            _bucket_by_doc_id(duplicates["doc_id"], buckets),
        )


def _find_duplicate_windows(bucket: pa.Table) -> pa.Table:
    _, duplicates = _split_first_occurrences(_unpack_entries(bucket, _OPEN))
    return pa.concat_tables(
        map(pa.table, (duplicates, _unpack_entries(bucket, _SETTLED)))
    ).select(["doc_id", "version", "start"])


def _split_first_occurrences(windows: Entries) -> tuple[Entries, Entries]:
    """Split windows into each fingerprint's first occurrence and its distinct later occurrences."""
    order = np.lexsort(
        [windows[name] for name in ("start", "version", "doc_id", "low", "high")]
    )

    def differs_from_previous(*names: str) -> np.ndarray:
        differs = np.ones(len(order), bool)
        differs[order[1:]] = np.any(
            [np.diff(windows[name][order]) != 0 for name in names], axis=0
        )
        return differs

    is_first = differs_from_previous("high", "low")
    is_duplicate = ~is_first & differs_from_previous("doc_id", "version", "start")
    return _take(windows, is_first), _take(windows, is_duplicate)


def _cut_spans(texts: list[bytes], spans: pa.Array) -> dict:
    words = TokenizedTexts(texts)
    spans_by_text = [
        [(span["start"], span["end"]) for span in text_spans]
        for text_spans in spans.to_pylist()
    ]
    return {
        "n_words": words.counts,
        "n_removed": [
            sum(end - start for start, end in text_spans)
            for text_spans in spans_by_text
        ],
        "rest": [
            _text_without_spans(words, index, text_spans) if text_spans else None
            for index, text_spans in enumerate(spans_by_text)
        ],
    }


def _text_without_spans(
    words: TokenizedTexts, index: int, spans: list[tuple[int, int]]
) -> bytes:
    """Remove each span, keeping the adjacent whitespace with more line breaks, or none at the start or end of the text."""
    first_word = words.first[index]
    word_count = words.counts[index]
    starts = words.starts[first_word : first_word + word_count]
    ends = words.ends[first_word : first_word + word_count]
    parts = []
    cursor = words.offsets[index]
    text_end = words.offsets[index + 1] - 1
    for start, end in spans:
        if start > 0:
            parts.append(words.data[cursor : ends[start - 1]])
        if start > 0 and end < word_count:
            separators = (
                words.data[ends[word_index - 1] : starts[word_index]]
                for word_index in (start, end)
            )
            parts.append(max(separators, key=lambda separator: separator.count(b"\n")))
        cursor = starts[end] if end < word_count else text_end
    return b"".join([*parts, words.data[cursor:text_end]])


def _unique_mask(ids: np.ndarray) -> np.ndarray:
    """Return a boolean mask that selects one element per dense id."""
    selected_indices = np.empty(ids.max(initial=-1) + 1, np.int64)
    selected_indices[ids] = np.arange(len(ids))
    return np.bincount(selected_indices, minlength=len(ids)) > 0


def _bucket_by_doc_id(doc_ids: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket locally resolved entries by document id, since they need not be co-located with other entries."""
    return hash_to_bucket(
        doc_ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15), buckets
    )


def _take(entries: Entries, indexer: np.ndarray) -> Entries:
    return {name: values[indexer] for name, values in entries.items()}


def _pack_entries(entries: Entries, role: int, buckets: np.ndarray) -> pa.RecordBatch:
    """Pack entries into one row of arrays per bucket. Entry order is preserved so that document ids compress well."""
    order = pc.sort_indices(pa.array(buckets)).to_numpy()
    bucket_ids, sizes = np.unique(buckets.astype(np.int32), return_counts=True)
    arrays = {
        name: to_list_array(sizes, values[order]) for name, values in entries.items()
    }
    return pa.record_batch(
        {
            "bucket": bucket_ids,
            "role": np.full(len(bucket_ids), role, np.int32),
            **arrays,
        }
    )


def _unpack_entries(bucket: pa.Table, role: int) -> Entries:
    rows = bucket.filter(pc.equal(bucket["role"], role)).drop_columns(
        ["bucket", "role"]
    )
    return {name: pc.list_flatten(rows[name]).to_numpy() for name in rows.column_names}
