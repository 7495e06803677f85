"""Shards from a consistent-hash ring with virtual nodes and bounded loads, in built-in functions only.

After Mirrokni, Thorup and Zadimoghaddam, "Consistent Hashing with Bounded Loads" (2018). A key's
home is the first virtual node clockwise from its hash. All keys try their home first; those that
find its shard full step on to the next node, and so on. Keys with one home walk the same way, so
the walk is worked out on one count per node, and each row only needs its rank at its home.
"""

from __future__ import annotations

import hashlib
import math
from bisect import bisect_left

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)

from tablegate.frames import nested_literal, materialize
from tablegate.functions.text import named
from tablegate.joins import hot_keys
from tablegate.llm.batches import row_hash, unique_column_name

VIRTUAL_NODES = 128
MAX_RING_NODES = 2**17
# Number of ranking buckets, each holding a range of one node's rows. Each hot id adds 2**HOT_ID_BITS more.
RANKING_CELLS = 2**17
HOT_ID_BITS = 12

_RING_BITS = 48
_SECTOR_BITS = 10


def assign_shards(
    rows: DataFrame,
    num_shards: int,
    *,
    key: str = "doc_id",
    virtual_nodes: int = VIRTUAL_NODES,
    slack: float = 0.0,
) -> DataFrame:
    """Add each row's ``shard``, its ``slot`` (contiguous from 0 within the shard) and its key's ``home_shard``.

    Without ``slack``, shard sizes differ by at most one row. Otherwise a shard may hold
    ``1 + slack`` times the mean, and fewer rows overflow their home shard. Adding a shard or a few
    rows reassigns only a small fraction of the existing rows.

    Each node's rows are ranked by ``doc_id`` hash across many tasks, so ``key`` may be heavily
    skewed. Null keys and ids are treated as ordinary values. Duplicate rows get distinct slots.
    A hash of all columns breaks ties on id and spreads hot ids across tasks, so the result does
    not depend on input partitioning. Output columns overwrite existing columns of the same name,
    and empty input returns no rows.
    """
    if (
        num_shards < 1
        or virtual_nodes < 1
        or num_shards * virtual_nodes > MAX_RING_NODES
        or slack < 0
    ):
        raise ValueError(
            f"A ring has 1 to {MAX_RING_NODES} virtual nodes in all, and no negative slack"
        )
    ring = sorted(
        (_virtual_node_position(shard, replica), shard)
        for shard in range(num_shards)
        for replica in range(virtual_nodes)
    )
    points, node_shards = map(list, zip(*ring))

    node_col, priority_col, bucket_col, rank_col, offset_col, range_col = (
        unique_column_name(rows, name)
        for name in ("node", "priority", "lane", "rank", "cell", "run")
    )
    hashed_df = rows.withColumns(
        {
            node_col: _find_successor(points, _ring_hash(key, "position")),
            priority_col: _ring_hash("doc_id", "priority"),
        }
    )
    hot_priorities = hot_keys(hashed_df, col(priority_col))
    hashed_df = hashed_df.withColumn(
        bucket_col,
        _ranking_bucket(
            priority_col, row_hash(rows), RANKING_CELLS // len(ring), hot_priorities
        ),
    )

    bucket_counts_df = materialize(
        hashed_df.groupBy(node_col, bucket_col).count().toDF("node", "lane", "n"),
        "ring",
    )
    node_counts = dict(bucket_counts_df.groupBy("node").sum("n").collect())
    shard_ranges = _allocate_shard_ranges(
        node_shards,
        node_counts,
        _shard_capacities(sum(node_counts.values()), num_shards, slack),
    )

    rows_before = F.sum("n").over(Window.partitionBy("node").orderBy("lane")) - col("n")
    # Ranking leaves the rows sorted by node and bucket, so the sort-merge join with the offsets does not reshuffle them.
    offsets_df = bucket_counts_df.select(
        struct("node", "lane", rows_before.alias("before")).alias(offset_col)
    ).hint("merge")
    # Small enough to broadcast: the number of ranges is at most the number of nodes plus shards.
    ranges_df = rows.sparkSession.range(1).select(
        explode(
            nested_literal(
                shard_ranges,
                "array<struct<node:int,start:long,stop:long,shard:int,slot:long>>",
            )
        ).alias(range_col)
    )
    return (
        hashed_df.withColumn(
            rank_col,
            row_number().over(
                Window.partitionBy(node_col, bucket_col).orderBy(
                    priority_col, row_hash(rows)
                )
            ),
        )
        .join(
            offsets_df,
            expr(
                f"{node_col} = {offset_col}.node AND {bucket_col} = {offset_col}.lane"
            ),
        )
        .withColumn(rank_col, expr(f"{offset_col}.before + {rank_col} - 1"))
        .join(
            broadcast(ranges_df),
            expr(
                f"{node_col} = {range_col}.node AND {rank_col} >= {range_col}.start AND {rank_col} < {range_col}.stop"
            ),
        )
        .withColumns(
            {
                "shard": expr(f"{range_col}.shard"),
                "slot": expr(f"{range_col}.slot + {rank_col} - {range_col}.start"),
                "home_shard": nested_literal(node_shards, "array<int>")[col(node_col)],
            }
        )
        .drop(node_col, priority_col, bucket_col, rank_col, offset_col, range_col)
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write the output of ``assign_shards`` to the new directory ``path``, partitioned as ``shard=S/part=P`` in slot order.

    Each part is written by one task, so the number of shards does not limit parallelism. Any
    existing ``part`` column is overwritten.
    """
    partitioned_df = sharded_df.withColumn(
        "part", expr(f"slot div {rows_per_file}")
    ).repartition("shard", "part")
    partitioned_df.sortWithinPartitions("shard", "part", "slot").write.partitionBy(
        "shard", "part"
    ).parquet(path)


def _virtual_node_position(shard: int, replica: int) -> int:
    return int.from_bytes(
        hashlib.sha256(f"{shard}/{replica}".encode()).digest()[: _RING_BITS // 8]
    )


def _ring_hash(column: str, salt: str) -> Column:
    return shiftrightunsigned(
        xxhash64(lit(salt), named(column).cast("string")), 64 - _RING_BITS
    )


def _find_successor(points: list[int], position: Column) -> Column:
    """Return the index of the first ring point at or after ``position``, searching only that position's sector."""
    shift = _RING_BITS - _SECTOR_BITS
    bounds = [
        bisect_left(points, sector << shift) for sector in range(2**_SECTOR_BITS + 1)
    ]
    sectors = [
        {"first": start, "points": points[start:stop]}
        for start, stop in zip(bounds, bounds[1:])
    ]
    sector = nested_literal(sectors, "array<struct<first:int,points:array<long>>>")[
        shiftright(position, shift).cast("int")
    ]
    return (
        sector["first"]
        + size(F.filter(sector["points"], lambda point: point < position))
    ) % len(points)


def _ranking_bucket(
    priority_col: str, digest: Column, buckets_per_node: int, hot: list[int]
) -> Column:
    """Return a bucket id that is non-decreasing in (priority, digest). The digest is evaluated only for hot priorities."""
    buckets_per_hot_key = 2**HOT_ID_BITS
    hot_keys_before = size(
        F.filter(
            nested_literal(hot, "array<long>"),
            lambda hot_key: hot_key < col(priority_col),
        )
    )
    sub_bucket = when(
        col(priority_col).isin(hot),
        shiftright(digest, 64 - HOT_ID_BITS) + buckets_per_hot_key // 2,
    ).otherwise(0)
    return (
        expr(f"{priority_col} div {2**_RING_BITS // buckets_per_node + 1}")
        + hot_keys_before * buckets_per_hot_key
        + sub_bucket
    )


def _shard_capacities(total: int, num_shards: int, slack: float) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * total / num_shards)] * num_shards
    return [
        total // num_shards + (shard < total % num_shards)
        for shard in range(num_shards)
    ]


def _allocate_shard_ranges(
    node_shards: list[int], node_counts: dict[int, int], capacities: list[int]
) -> list[dict]:
    """Split each node's rows into rank ranges, and assign each range a shard and a starting slot.

    Every range exhausts a node's rows or fills a shard, so the range count is at most the number of nodes plus shards.
    """
    loads = [0] * len(capacities)
    pending_offsets = dict.fromkeys(sorted(node_counts), 0)
    ranges, probe_offset = [], 0
    while pending_offsets:
        for node, start in list(pending_offsets.items()):
            shard = node_shards[(node + probe_offset) % len(node_shards)]
            num_assigned = min(
                node_counts[node] - start, capacities[shard] - loads[shard]
            )
            if num_assigned:
                stop = pending_offsets[node] = start + num_assigned
                ranges.append(
                    {
                        "node": node,
                        "start": start,
                        "stop": stop,
                        "shard": shard,
                        "slot": loads[shard],
                    }
                )
                loads[shard] += num_assigned
                if stop == node_counts[node]:
                    del pending_offsets[node]
        probe_offset += 1
    return ranges
