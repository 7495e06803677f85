"""Reassemble records whose quoted fields span multiple lines, without reading a whole file in one task.

Whether a line starts inside a quoted field depends on every preceding line, which is why Spark's
``multiLine`` reader cannot split a file. However, each line is just a transition on a boolean quote
state, and transitions compose. Each chunk of lines is therefore evaluated for both possible start
states, a pass over one summary row per chunk resolves the actual state, and lines are grouped into records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lag,
    last,
    lit,
    max_by,
    octet_length,
    sort_array,
    struct,
    when,
)

from tablegate.errors import UnreadableFeed
from tablegate.feeds import ReadOptions
from tablegate.frames import materialize
from tablegate.joins import Lookup

LINES_PER_CHUNK = 1 << 18
# Each record must fit in a single task's memory. Larger records are assumed to come from an unclosed quote.
MAX_RECORD_BYTES = 128 * 1024 * 1024

_LINE_COLUMNS = ("file_id", "block_no", "line_no", "line_text")


def join_continued_lines(
    lines: DataFrame,
    options: ReadOptions,
    lines_per_chunk: int = LINES_PER_CHUNK,
    *,
    files: DataFrame | None = None,
) -> DataFrame:
    """Merge each line that ends inside quotes with its continuation lines, separated by line feeds.

    A merged record keeps the position of its first line. An unclosed quote extends to the end of the file.
    Raises ``UnreadableFeed`` for an oversized record, reporting its line number and its path from ``files``.
    """
    scanned_lines = materialize(
        _scan_chunks(lines, options, lines_per_chunk), "multiline"
    )
    start_states = Lookup.stored(_resolve_chunk_start_states(scanned_lines))
    resolved_lines = start_states.join(scanned_lines, "chunk", even_keys=True).select(
        *_LINE_COLUMNS,
        _select_by_start_state("starts_open").alias("starts_open"),
        _select_by_start_state("ends_open").alias("ends_open"),
        (col("records_before_chunk") + _select_by_start_state("records_before")).alias(
            "record_no"
        ),
    )
    is_fragment = col("starts_open") | col("ends_open")
    _check_record_size_limit(resolved_lines.where(is_fragment), scanned_lines, files)
    merged_records = (
        resolved_lines.where(is_fragment)
        .groupBy("file_id", "record_no")
        .agg(
            sort_array(collect_list(struct("block_no", "line_no", "line_text"))).alias(
                "fragments"
            )
        )
        .selectExpr(
            "file_id",
            "fragments[0].block_no AS block_no",
            "fragments[0].line_no AS line_no",
            r"array_join(fragments.line_text, '\n') AS line_text",
        )
    )
    return (
        resolved_lines.where(~is_fragment)
        .select(*_LINE_COLUMNS)
        .unionByName(merged_records)
    )


def _check_record_size_limit(
    fragments: DataFrame, lines: DataFrame, files: DataFrame | None
) -> None:
    record_sizes = fragments.groupBy("file_id", "record_no").agg(
        F.min(struct("block_no", "line_no")).alias("start"),
        F.sum(octet_length("line_text")).alias("bytes"),
    )
    for file_id, _, (block_no, line_no), size in record_sizes.where(
        col("bytes") > MAX_RECORD_BYTES
    ).take(1):
        is_same_file = col("file_id") == file_id
        if block_no:
            is_earlier = f"block_no < {block_no} OR block_no = {block_no} AND line_no < {line_no}"
            line_no = 2 + lines.where(is_same_file).where(is_earlier).count()
        name = (
            f"file {file_id}"
            if files is None
            else files.where(is_same_file).first().file_path
        )
        raise UnreadableFeed(
            f"The record at line {line_no} of {name} has {size} bytes. Is a quote left open?"
        )


def _scan_chunks(
    lines: DataFrame, options: ReadOptions, lines_per_chunk: int
) -> DataFrame:
    """Compute each line's quote state and record offset for both chunk start states: outside and inside quotes."""
    text = col("line_text")
    chunked_lines = lines.withColumns(
        {
            "chunk": expr(
                f"struct(file_id, block_no, line_no DIV {lines_per_chunk} AS chunk_no)"
            ),
            "ends_open_from_outside": options.ends_inside_quotes(text),
            "ends_open_from_inside": options.ends_inside_quotes(
                concat(lit(options.quote), text)
            ),
        }
    )
    chunk_window = Window.partitionBy("chunk").orderBy("line_no")
    state_columns = {}
    for start_state, starts_open in (("outside", False), ("inside", True)):
        ends_open = col(f"ends_open_from_{start_state}")
        state_columns[f"starts_open_from_{start_state}"] = lag(
            ends_open, default=starts_open
        ).over(chunk_window)
        state_columns[f"records_before_from_{start_state}"] = count_if(~ends_open).over(
            _preceding_rows_window(chunk_window)
        )
    return _accumulate_quote_state(chunked_lines, chunk_window).withColumns(
        state_columns
    )


def _resolve_chunk_start_states(scanned_lines: DataFrame) -> DataFrame:
    """Return one row per chunk, with whether it starts inside quotes and the number of records that end before it."""
    chunks = scanned_lines.groupBy("chunk").agg(
        max_by("ends_open_from_outside", "line_no").alias("ends_open_from_outside"),
        max_by("ends_open_from_inside", "line_no").alias("ends_open_from_inside"),
        count_if(~col("ends_open_from_outside")).alias("records_from_outside"),
        count_if(~col("ends_open_from_inside")).alias("records_from_inside"),
    )
    file_window = Window.partitionBy("chunk.file_id").orderBy("chunk")
    records_before = coalesce(
        F.sum(_select_by_start_state("records")).over(
            _preceding_rows_window(file_window)
        ),
        lit(0),
    )
    return (
        _accumulate_quote_state(chunks, file_window)
        .withColumn(
            "chunk_starts_open",
            lag("ends_open_from_outside", default=False).over(file_window),
        )
        .select(
            "chunk", "chunk_starts_open", records_before.alias("records_before_chunk")
        )
    )


def _accumulate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose per-row quote state transitions into cumulative transitions over ``window``.

    A transition preserves the state, toggles it, or resets it to a fixed value. The cumulative state is
    the last reset value (or the start state if there was no reset), inverted once per subsequent toggle.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    from_outside = col("ends_open_from_outside")
    from_inside = col("ends_open_from_inside")
    toggle_parity = col("flipped")
    last_reset = last(
        when(from_outside == from_inside, from_outside != toggle_parity),
        ignorenulls=True,
    ).over(running_window)
    return (
        transitions.withColumn(
            "flipped",
            count_if(from_outside & ~from_inside).over(running_window) % 2 == 1,
        )
        .withColumns(
            {
                "ends_open_from_outside": coalesce(last_reset, lit(False))
                != toggle_parity,
                "ends_open_from_inside": coalesce(last_reset, lit(True))
                != toggle_parity,
            }
        )
        .drop("flipped")
    )


def _select_by_start_state(name: str) -> Column:
    """Select the column variant that matches the chunk's resolved start state."""
    return expr(f"IF(chunk_starts_open, {name}_from_inside, {name}_from_outside)")


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
