"""Exchange clustering: reassign words between classes to increase the likelihood of a class bigram model.

The objective follows Brown et al., "Class-Based n-gram Models of Natural Language" (1992), and the
exchange algorithm follows Martin, Liermann and Ney (1998). As in Uszkoreit and Brants (2008), tasks
score moves for a subset of the words in parallel, against class counts that are then updated exactly.

The clustered items are units with integer IDs, each a word or a set of words. Unit 0 is the boundary
between texts and is the only member of class 0. Bigrams stay in distributed tables. Class assignments
are broadcast, using one byte per unit for up to 256 classes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tablegate.frames import temporary_table
from tablegate.llm.batches import iter_text_chunks

# Reassigning all words at once causes oscillation, so each sweep is split into this many steps.
STEPS_PER_SWEEP = 3
# Bigram counts are aggregated in buckets. The number of buckets scales with the corpus size.
WORDS_PER_BUCKET = 1_000_000

_COUNTING_CHUNK_BYTES = 8 * 1024 * 1024
# Bigrams are shuffled as compressed arrays. Each entry is a 64-bit key of two unit IDs, plus its count.
_PACKED_COUNTS_SCHEMA = "bucket long, size long, pack binary"
_ENTRY_BYTES = 16
# A neighbour is a 31-bit unit ID plus a bit set if it follows. Counts use the smallest dtype that fits the row.
_CONTEXT_SCHEMA = "unit int, neighbours binary, counts binary"
# Units are scored in batches, each on a copy of the class counts it affects. This caps the cells per batch.
_SCORING_BATCH_CELLS = 2**18


@dataclass(frozen=True)
class Clustering:
    """The class assignment of each unit and the class-to-class transition counts."""

    class_of: np.ndarray
    transitions: np.ndarray

    @property
    def log_likelihood(self) -> float:
        """The log-likelihood of the training text in nats, up to a constant independent of the clustering."""
        return (
            _x_log_x(self.transitions).sum()
            - 2 * _x_log_x(self.transitions.sum(axis=1)).sum()
        )


def exchange_clustering(
    sequences: DataFrame, num_words: int, num_units: int, classes: int, sweeps: int
) -> Clustering:
    """Cluster the units of a corpus of ``num_words`` words. Each ``path`` is a text's 32-bit unit IDs, followed by 0.

    Units are initially assigned to classes round-robin. The search stops after ``sweeps`` sweeps, or after a
    sweep with no moves, and returns the best clustering found. Only moves and class counts reach the driver.
    """
    if classes < 2:
        raise ValueError(
            "There are at least two classes: one for the boundary and one for words"
        )
    if num_units > 2**31:
        raise OverflowError("The units can't be numbered in 32 bits")
    aggregated = _aggregate_contexts(sequences, num_words).selectExpr(
        "*", f"pmod(hash(unit), {STEPS_PER_SWEEP}) AS turn"
    )
    with temporary_table(aggregated, partition_by="turn") as contexts:
        return _run_exchange_sweeps(contexts, num_units, classes, sweeps)


def _run_exchange_sweeps(
    contexts: DataFrame, num_units: int, classes: int, sweeps: int
) -> Clustering:
    """Run the sweeps and return the best clustering. After one full scan, each step reads only its ``turn`` partition."""

    def aggregate_counts(
        df: DataFrame, count_fn: Callable, **shared: Broadcast
    ) -> np.ndarray:
        partial_counts = df.mapInArrow(
            partial(count_fn, classes=classes, **shared), "counts array<double>"
        ).toArrow()
        return (
            partial_counts["counts"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, classes, classes)
            .sum(axis=0)
        )

    broadcast = contexts.sparkSession.sparkContext.broadcast
    initial_classes = np.append(0, 1 + np.arange(num_units - 1) % (classes - 1)).astype(
        np.min_scalar_type(classes - 1)
    )
    shared = broadcast(initial_classes)
    current = Clustering(
        initial_classes, aggregate_counts(contexts, _count_transitions, shared=shared)
    )
    best, idle_steps = current, 0
    for step in range(sweeps * STEPS_PER_SWEEP):
        active_contexts = contexts.where(
            f"unit > 0 AND turn = {step % STEPS_PER_SWEEP}"
        )
        choose_moves = partial(
            _choose_moves, shared=shared, transitions=current.transitions
        )
        moves = active_contexts.mapInArrow(
            choose_moves, "unit int, target int"
        ).toArrow()
        if moves.num_rows:
            class_of = current.class_of.copy()
            class_of[moves["unit"].to_numpy()] = moves["target"].to_numpy()
            before, shared = shared, broadcast(class_of)
            deltas = aggregate_counts(
                active_contexts, _count_transition_deltas, before=before, after=shared
            )
            before.unpersist()
            current = Clustering(class_of, current.transitions + deltas)
            best = max(best, current, key=lambda clustering: clustering.log_likelihood)
            idle_steps = 0
        elif (idle_steps := idle_steps + 1) == STEPS_PER_SWEEP:
            break
    return best


def find_best_class(
    clustering: Clustering,
    unit: int,
    neighbours: np.ndarray,
    follows: np.ndarray,
    counts: np.ndarray,
) -> int:
    """Return the maximum-likelihood class for a unit, holding all others fixed. Ties keep the current class.

    Each of its ``neighbours`` occurs ``counts`` times, after the unit where ``follows`` is true and before it otherwise.
    """
    return int(find_best_classes(clustering, [(unit, neighbours, follows, counts)])[0])


def find_best_classes(clustering: Clustering, contexts: Sequence[tuple]) -> np.ndarray:
    """Vectorized ``find_best_class`` over ``(unit, neighbours, follows, counts)`` tuples, each scored independently."""
    transitions = clustering.transitions
    batch_idx = np.arange(len(contexts))
    current_classes = clustering.class_of[[unit for unit, *_ in contexts]]
    incoming, outgoing = neighbour_counts = np.empty(
        (2, len(contexts), len(transitions))
    )
    self_loops = np.empty((len(contexts), 1))
    for row, (unit, neighbours, follows, counts) in enumerate(contexts):
        is_other = neighbours != unit
        neighbour_counts[:, row] = _count_neighbours_by_class(
            clustering.class_of.take(neighbours),
            follows,
            counts * is_other,
            len(transitions),
        )
        self_loops[row] = counts[~is_other & follows].sum()
    token_counts = outgoing.sum(axis=1, keepdims=True) + self_loops

    rows = transitions[current_classes] - outgoing
    columns = transitions.T[current_classes] - incoming
    diagonal, class_totals = (
        np.tile(vector, (len(contexts), 1))
        for vector in (transitions.diagonal(), transitions.sum(axis=1))
    )
    diagonal[batch_idx, current_classes] -= (
        outgoing[batch_idx, current_classes]
        + incoming[batch_idx, current_classes]
        + self_loops[:, 0]
    )
    rows[batch_idx, current_classes] = columns[batch_idx, current_classes] = diagonal[
        batch_idx, current_classes
    ]
    class_totals[batch_idx, current_classes] -= token_counts[:, 0]

    gains = (
        _column_deltas(transitions.T.copy(), current_classes, columns, rows, outgoing)
        + _column_deltas(transitions, current_classes, rows, columns, incoming)
        + (
            _x_log_x_delta(diagonal, outgoing + incoming + self_loops)
            - _x_log_x_delta(diagonal, outgoing)
            - _x_log_x_delta(diagonal, incoming)
        )
        - 2 * _x_log_x_delta(class_totals, token_counts)
    )
    targets = 1 + gains[:, 1:].argmax(axis=1)
    return np.where(
        gains[batch_idx, targets] > gains[batch_idx, current_classes] + 1e-9,
        targets,
        current_classes,
    )


def _count_neighbours_by_class(
    labels: np.ndarray, follows: np.ndarray, counts: np.ndarray, classes: int
) -> np.ndarray:
    """Sum a unit's neighbour counts by class. Row 0 counts preceding neighbours and row 1 following ones."""
    return np.bincount(follows * classes + labels, counts, 2 * classes).reshape(
        2, classes
    )


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _x_log_x_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    return _x_log_x(counts + increments) - _x_log_x(counts)


def _column_deltas(
    matrix: np.ndarray,
    current_classes: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    increments: np.ndarray,
) -> np.ndarray:
    """For each unit, compute the change in each column's sum of ``x log x`` from adding the unit's ``increments`` to it.

    Removing a unit changes only the row and column of its current class. ``rows`` and ``columns`` hold their new values.
    """
    unit_idx, row_idx = np.nonzero(increments)
    is_current_row = row_idx == current_classes[unit_idx]
    current_column_idx = (np.arange(len(unit_idx)), current_classes[unit_idx])

    def take_rows_without_unit(
        matrix: np.ndarray, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        cells = matrix.take(row_idx, axis=0)
        cells[current_column_idx], cells[is_current_row] = (
            columns[unit_idx, row_idx],
            rows[unit_idx[is_current_row]],
        )
        return cells

    deltas = take_rows_without_unit(matrix, rows, columns)
    deltas += increments[unit_idx, row_idx, None]
    deltas *= np.log(deltas)
    deltas -= take_rows_without_unit(*map(_x_log_x, (matrix, rows, columns)))
    bounds = np.searchsorted(unit_idx, np.arange(len(current_classes) + 1)).tolist()
    return np.array([deltas[start:end].sum(axis=0) for start, end in pairwise(bounds)])


def _aggregate_contexts(sequences: DataFrame, num_words: int) -> DataFrame:
    """Return one row per ``unit``, with arrays of its distinct left and right ``neighbours`` and their ``counts``.

    Counts are pre-aggregated by bigram so that a frequent unit's bucket receives each neighbour only once.
    """
    buckets = max(
        sequences.sparkSession.sparkContext.defaultParallelism,
        num_words // WORDS_PER_BUCKET + 1,
    )

    def assign_buckets(values: np.ndarray) -> np.ndarray:
        return (values % buckets).astype(np.min_scalar_type(buckets))

    def count_partition_bigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, chunk in iter_text_chunks(batch["path"], _COUNTING_CHUNK_BYTES):
                yield from pack_by_bigram(*_count_bigrams(chunk)).to_batches()

    def pack_by_bigram(keys: np.ndarray, counts: np.ndarray) -> pa.Table:
        return _pack_counts(
            assign_buckets((keys >> 32) + (keys & 0xFFFFFFFF)), keys, counts
        )

    def merge_bigram_counts(packed_counts: pa.Table) -> pa.Table:
        keys, counts = _sort_in_place(
            *_to_bidirectional_keys(*_sum_by_key(*_unpack_counts(packed_counts)))
        )
        return _pack_counts(assign_buckets((keys >> 32).astype(np.int32)), keys, counts)

    def group_by_unit(packed_counts: pa.Table) -> pa.Table:
        keys, counts = _unpack_counts(packed_counts)
        units, starts = _find_runs(keys >> 32)
        counts = [
            _narrowed(unit_counts).tobytes()
            for unit_counts in np.split(counts, starts[1:])
        ]
        neighbours = _to_binary_array(keys.astype(np.uint32), starts)
        return pa.table(
            {"unit": units.astype(np.int32), "neighbours": neighbours, "counts": counts}
        )

    partial_counts = sequences.mapInArrow(
        count_partition_bigrams, _PACKED_COUNTS_SCHEMA
    )
    bigrams = (
        partial_counts.repartition(buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(merge_bigram_counts, _PACKED_COUNTS_SCHEMA)
    )
    return (
        bigrams.repartition(buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(group_by_unit, _CONTEXT_SCHEMA)
    )


def _count_bigrams(sequences: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct bigram keys and their counts. Unit 0 is prepended to the first sequence."""
    unit_ids = np.frombuffer(b"".join([bytes(4), *sequences]), np.int32)
    keys = unit_ids[:-1].astype(np.int64) << 32 | unit_ids[1:]
    keys.sort()
    keys, starts = _find_runs(keys)
    return keys, _narrowed(np.diff(starts, append=len(unit_ids) - 1))


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and the total count for each. ``keys`` must be sorted."""
    distinct_keys, starts = _find_runs(keys)
    return distinct_keys, _narrowed(np.add.reduceat(counts, starts))


def _to_bidirectional_keys(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each bigram into two (unit, neighbour) keys, one per direction."""
    first, second = keys >> 32, keys & 0xFFFFFFFF
    bidirectional_keys = np.empty((2, len(keys)), np.int64)
    np.bitwise_or(
        first << 32 | 1, second.astype(np.uint32) << 1, out=bidirectional_keys[0]
    )
    np.bitwise_or(second << 32, first.astype(np.uint32) << 1, out=bidirectional_keys[1])
    return bidirectional_keys.ravel(), np.tile(counts, 2)


def _sort_in_place(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    counts[:] = counts[np.argsort(keys)]
    keys.sort()
    return keys, counts


def _narrowed(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max()))


def _find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a non-empty sorted array and the start index of each run."""
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    return values[starts], starts


def _to_binary_array(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    offsets = np.append(starts, len(values)).astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
        pa.binary()
    )


def _pack_counts(buckets: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
    """Pack sorted keys and their counts into one row per bucket. Keys are delta-encoded for better compression."""
    order = np.argsort(buckets, kind="stable")
    bucket_ids, starts = _find_runs(buckets[order])
    sizes, payloads = [], []
    for indices in np.split(order, starts[1:]):
        entries = np.column_stack(
            [np.diff(keys[indices], prepend=0), counts[indices].astype(np.int64)]
        )
        sizes.append(entries.nbytes)
        payloads.append(
            pa.compress(entries.view(np.uint8).T.tobytes(), "zstd", asbytes=True)
        )
    return pa.table(
        {"bucket": bucket_ids.astype(np.int64), "size": sizes, "pack": payloads}
    )


def _unpack_counts(packed_counts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode packed rows into sorted keys and their counts."""
    sizes = packed_counts["size"].to_pylist()
    ends = np.cumsum(sizes) // _ENTRY_BYTES
    keys = np.empty(ends[-1], np.int64)
    counts = np.empty(ends[-1], np.int64)
    for size, end, payload in zip(sizes, ends, packed_counts["pack"]):
        byte_planes = np.frombuffer(
            pa.decompress(payload.as_buffer(), size, "zstd"), np.uint8
        ).reshape(_ENTRY_BYTES, -1)
        key_deltas, payload_counts = byte_planes.T.copy().view(np.int64).T
        keys[end - len(key_deltas) : end], counts[end - len(key_deltas) : end] = (
            np.cumsum(key_deltas),
            payload_counts,
        )
    return _sort_in_place(keys, counts)


def _iter_contexts(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Yield each row's unit and its arrays of neighbours, directions and counts."""
    for unit, neighbours, counts in zip(
        batch["unit"].to_pylist(), batch["neighbours"], batch["counts"]
    ):
        neighbours = np.frombuffer(neighbours.as_buffer(), np.uint32)
        counts = counts.as_buffer()
        counts = np.frombuffer(counts, f"u{len(counts) // len(neighbours)}")
        yield unit, neighbours >> 1, (neighbours & 1).astype(bool), counts


def _count_transitions(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, classes: int
) -> Iterator[pa.RecordBatch]:
    class_of = shared.value
    transitions = np.zeros((classes, classes))
    for batch in batches:
        for unit, neighbours, follows, counts in _iter_contexts(batch):
            transitions[class_of[unit]] += np.bincount(
                class_of.take(neighbours), counts * follows, classes
            )
    yield pa.record_batch({"counts": [transitions.ravel()]})


def _count_transition_deltas(
    batches: Iterator[pa.RecordBatch], before: Broadcast, after: Broadcast, classes: int
) -> Iterator[pa.RecordBatch]:
    """Compute how moves change the transition counts. A bigram of two moved units is counted once, with its first unit."""
    has_moved = before.value != after.value
    deltas = np.zeros((classes, classes))
    for batch in batches:
        for unit, neighbours, follows, counts in _iter_contexts(
            batch.filter(has_moved[batch["unit"].to_numpy()])
        ):
            attributed_counts = counts * (follows | ~has_moved.take(neighbours))
            for sign, class_of in ((-1, before.value), (1, after.value)):
                incoming, outgoing = sign * _count_neighbours_by_class(
                    class_of.take(neighbours), follows, attributed_counts, classes
                )
                deltas[class_of[unit]] += outgoing
                deltas[:, class_of[unit]] += incoming
    yield pa.record_batch({"counts": [deltas.ravel()]})


def _choose_moves(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, transitions: np.ndarray
) -> Iterator[pa.RecordBatch]:
    clustering = Clustering(shared.value, transitions)
    for batch in batches:
        units = batch["unit"].to_numpy()
        contexts = _iter_contexts(batch)
        best_classes = []
        while chunk := list(
            islice(contexts, max(1, _SCORING_BATCH_CELLS // transitions.size))
        ):
            best_classes.extend(find_best_classes(clustering, chunk))
        targets = np.array(best_classes, np.int32)
        has_moved = targets != clustering.class_of[units]
        yield pa.record_batch({"unit": units[has_moved], "target": targets[has_moved]})
