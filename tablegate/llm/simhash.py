"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures.

When fingerprints within Hamming distance ``k`` are split into ``k // 2 + 1`` segments, at least one
segment differs by at most one bit. Such segments are equal once that bit is masked. Each distinct
segment is therefore indexed under all its single-wildcard variants, an equi-join finds its
neighbours, and the candidate fingerprints are verified on all 64 bits. See Zhang et al.,
"HmSearch: An Efficient Hamming Distance Query Processing Algorithm" (2013).

No step needs a whole group in memory. Identical fingerprints are deduplicated first, and a variant
matches at most two segments. Segments shared by many fingerprints are verified in tiles of bounded
size, and each task emits a spanning forest instead of every edge it finds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    isnull,
    struct,
    xxhash64,
)

from tablegate.frames import materialize
from tablegate.joins import Lookup, salted_join
from tablegate.llm.batches import map_texts, row_hash, unique_column_name, encode_utf8
from tablegate.operators.graph import connected_components

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
# The expected number of fingerprints along one side of a tile.
TILE_SIZE = 1024

_SHINGLE_BATCH_SIZE = 2**16
_EDGE_BATCH_SIZE = 2**20


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a signed 64-bit SimHash, setting each bit that is set in over half of the shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A shingle is ``shingle_words`` consecutive words joined by a
    space, or all the words of a shorter text. Null texts and texts without words hash to 0.
    """
    return map_texts(
        lambda texts: [_compute_simhash(text, shingle_words) for text in texts],
        "long",
        text,
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row. See ``group_fingerprints``.

    Null and empty texts share the fingerprint 0, and long texts are not truncated. Duplicate rows
    get identical results, other columns are ignored, and empty input returns no rows.
    """
    fingerprints_df = docs.select(
        "doc_id", simhash("text", shingle_words).alias("fingerprint")
    )
    return group_fingerprints(
        materialize(fingerprints_df, "fingerprints"), max_distance
    )


def group_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Label each ``doc_id`` and ``fingerprint`` with ``component_id``, the smallest id in its connected component.

    Fingerprints share an edge if their Hamming distance is at most ``max_distance``. Rows with a
    null id still form edges, and a component with only null ids gets a null ``component_id``.
    """
    fingerprints_df = fingerprints_df.select("doc_id", "fingerprint")
    components_df = _find_components(fingerprints_df, max_distance, tile_size)
    component_ids_df = components_df.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    labels_df = salted_join(components_df, component_ids_df, "root", "inner").select(
        "fingerprint", "component_id"
    )
    return salted_join(fingerprints_df, labels_df, "fingerprint", "left")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the smallest id. No columns are added.

    Each row is grouped by its own text, even if its id is duplicated or null. Null ids sort last,
    and ties are broken by text hash, then by row hash. Null and empty texts form one group, and
    empty input returns no rows.
    """
    dedup_key = struct(
        isnull("doc_id").alias("is_unnamed"),
        "doc_id",
        xxhash64(encode_utf8()).alias("text_hash"),
    )
    key_col = unique_column_name(docs, "key")
    row_number_col = unique_column_name(docs, "copy")
    fingerprints_df = docs.select(
        dedup_key.alias("doc_id"), simhash("text", shingle_words).alias("fingerprint")
    )
    canonical_keys_df = (
        _find_components(fingerprints_df, max_distance, TILE_SIZE)
        .groupBy("root")
        .agg(F.min("first_id").alias(key_col))
        .select(key_col)
    )
    # Each task shuffles only one copy of a duplicate row. The window leaves the rows sorted by key, so the
    # sort-merge join does not reshuffle them, provided both join keys have exactly the same type.
    keyed_df = docs.withColumn(
        key_col, dedup_key.cast(canonical_keys_df.schema[key_col].dataType)
    )
    row_number = F.row_number().over(
        Window.partitionBy(key_col).orderBy(row_hash(docs))
    )
    deduplicated_df = keyed_df.withColumn(row_number_col, row_number).where(
        col(row_number_col) == 1
    )
    return deduplicated_df.join(canonical_keys_df.hint("merge"), key_col).drop(
        key_col, row_number_col
    )


def _find_components(
    fingerprints_df: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``first_id`` and ``root``, the smallest fingerprint in its component."""
    if not 0 <= max_distance < 64:
        raise ValueError("The distance between fingerprints is 0 to 63 bits")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        "fingerprints",
    )
    roots_df = connected_components(
        _build_edges(distinct_df.select("fingerprint"), max_distance, tile_size)
    )
    components_df = distinct_df.join(
        roots_df.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    return materialize(
        components_df.withColumn("root", coalesce("root", "fingerprint")), "components"
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def _build_edges(
    fingerprints_df: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Build edges that connect, directly or transitively, all distinct fingerprints within ``max_distance`` of each other."""
    num_segments = max_distance // 2 + 1
    segments_sql = ", ".join(
        f"named_struct('shift', {low}, 'width', {high - low},"
        f" 'value', shiftrightunsigned(shiftleft(fingerprint, {64 - high}), {64 - high + low}))"
        for low, high in pairwise(
            64 * i // num_segments for i in range(num_segments + 1)
        )
    )
    exploded_df = fingerprints_df.selectExpr(
        "fingerprint", f"inline(array({segments_sql}))"
    )
    segments_df = materialize(
        exploded_df.groupBy("shift", "width", "value").agg(
            ceil(count("*") / tile_size).alias("blocks"),
            bit_and("fingerprint").alias("in_all"),
            bit_or("fingerprint").alias("in_any"),
        ),
        "segments",
    )
    segment_key = struct("shift", "value").alias("segment")
    hot_segments = Lookup.of(
        segments_df.where("blocks > 1").select(segment_key, "blocks")
    )
    blocks_df = (
        hot_segments.join_many(exploded_df.select("*", segment_key), "segment", "left")
        .groupBy(
            "shift",
            "value",
            expr("pmod(xxhash64(fingerprint), coalesce(blocks, 1)) AS block"),
        )
        .agg(collect_list("fingerprint").alias("ones"))
    )
    tiles_df = (
        _find_candidate_segment_pairs(segments_df, max_distance)
        .withColumn("block", expr("explode(sequence(0, blocks - 1))"))
        .join(blocks_df, ["shift", "value", "block"])
        .withColumn(
            "other_block",
            expr(
                "explode(sequence(IF(value = other_value, block, 0), other_blocks - 1))"
            ),
        )
        .join(
            blocks_df.toDF("shift", "other_value", "other_block", "others"),
            ["shift", "other_value", "other_block"],
        )
    )
    verify = partial(_verify_tiles, max_distance=max_distance)
    return tiles_df.select("ones", "others").mapInArrow(verify, "one long, other long")


def _find_candidate_segment_pairs(
    segments_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return each pair of segments one bit apart once, plus a self-pair for each segment with multiple fingerprints.

    A pair is pruned if more than ``max_distance`` bits are set in all fingerprints on one side and none on the other.
    """
    variants_df = segments_df.selectExpr(
        "*", "explode(sequence(0, width - 1)) AS wildcard"
    ).selectExpr(
        "shift",
        "wildcard",
        "value & ~shiftleft(1L, wildcard) AS variant",
        "value",
        "blocks",
        "in_all",
        "in_any",
    )
    bit_unset_df = variants_df.where("value = variant")
    bit_set_df = variants_df.where("value <> variant").toDF(
        "shift",
        "wildcard",
        "variant",
        "other_value",
        "other_blocks",
        "other_in_all",
        "other_in_any",
    )
    one_bit_pairs_df = (
        bit_unset_df.join(bit_set_df, ["variant", "wildcard", "shift"])
        .where(
            f"bit_count((in_all & ~other_in_any) | (other_in_all & ~in_any)) <= {max_distance}"
        )
        .select("shift", "value", "blocks", "other_value", "other_blocks")
    )
    return one_bit_pairs_df.union(
        segments_df.where("in_all <> in_any").select(
            "shift", "value", "blocks", "value", "blocks"
        )
    )


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    edge_buffer, num_buffered = [], 0
    for batch in batches:
        for left_block, right_block in zip(batch["ones"], batch["others"]):
            left_fingerprints = left_block.values.to_numpy()
            right_fingerprints = right_block.values.to_numpy()
            distances = np.bitwise_count(
                (left_fingerprints[:, None] ^ right_fingerprints).view(np.uint64)
            )
            left_indices, right_indices = np.nonzero(
                (distances <= max_distance) & (distances > 0)
            )
            if len(left_indices):
                edge_buffer.append(
                    np.stack(
                        [
                            left_fingerprints[left_indices],
                            right_fingerprints[right_indices],
                        ]
                    )
                )
                num_buffered += len(left_indices)
            if num_buffered >= _EDGE_BATCH_SIZE:
                yield _spanning_forest(np.hstack(edge_buffer))
                edge_buffer, num_buffered = [], 0
    if edge_buffer:
        yield _spanning_forest(np.hstack(edge_buffer))


def _spanning_forest(edges: np.ndarray) -> pa.RecordBatch:
    """Reduce a two-row edge array to one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
    is_non_root = nodes != nodes[parent]
    return pa.record_batch(
        {"one": nodes[is_non_root], "other": nodes[parent][is_non_root]}
    )
