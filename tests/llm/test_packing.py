from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tablegate.llm import plans
from tablegate.llm.packing import (
    BIN_CAPACITY,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
    with_piece_texts,
)
from tests.builders import collect_sorted_rows
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    words_of,
)

NAMES = st.sampled_from([None, "a", "b", "c", "d"])


def validate_bins(pieces: list, capacity: int) -> dict:
    bins = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.bin_offset, piece.n_tokens)):
        assert piece.bin_offset == sum(other.n_tokens for other in bins[piece.bin_id])
        assert piece.bin_offset + piece.n_tokens <= capacity
        for column in ("source", "cluster"):
            assert piece[column] is None or all(
                other[column] != piece[column] for other in bins[piece.bin_id]
            )
        bins[piece.bin_id].append(piece)
    return bins


@settings(max_examples=300)
@given(
    st.lists(st.tuples(st.integers(1, 10), NAMES, NAMES), max_size=40),
    st.integers(1, 3),
)
def test_best_fit_assigns_each_item_to_fullest_compatible_bin(items, max_per_source):
    def count_matches(item: tuple, bin_items: list, key_index: int) -> int:
        return sum(
            item[key_index] is not None and item[key_index] == other[key_index]
            for other in bin_items
        )

    bins = defaultdict(list)
    for item, placement in zip(items, pack_best_fit(items, 10, max_per_source)):
        loads = {
            bin_id: sum(other[0] for other in bin_items)
            for bin_id, bin_items in bins.items()
            if count_matches(item, bin_items, 1) < max_per_source
            and not count_matches(item, bin_items, 2)
        }
        expected_bin = max(
            (bin_id for bin_id in loads if loads[bin_id] + item[0] <= 10),
            key=loads.get,
            default=len(bins),
        )
        assert placement == (expected_bin, loads.get(expected_bin, 0))
        bins[expected_bin].append(item)


def test_skewed_source_and_cluster_are_distributed_across_pools(spark):
    def pack_and_collect(num_partitions: int) -> list:
        docs = spark.range(3000, numPartitions=num_partitions).selectExpr(
            "id AS doc_id",
            "IF(id % 4 = 0, 'copy', string(id)) AS text",
            "IF(id % 3 = 0, 0, id % 29) AS source",
        )
        return pack_documents(
            docs, 100, length=pmod(F.hash("doc_id"), lit(90)) + 1, pool_size=500
        ).collect()

    pieces = pack_and_collect(1)
    assert sorted(pieces) == sorted(pack_and_collect(7))
    assert sorted(piece.doc_id for piece in pieces) == list(range(3000))
    assert sum(piece.n_tokens for piece in pieces) > 0.95 * 100 * len(
        validate_bins(pieces, 100)
    )


def test_duplicate_rows_are_distributed_across_pools(spark):
    def pack_and_collect(num_partitions: int) -> list:
        ids_df = spark.range(3001, numPartitions=num_partitions).selectExpr(
            "IF(id % 3 = 0, -1, id) AS doc_id"
        )
        docs = ids_df.selectExpr(
            "doc_id", "string(doc_id) AS text", "doc_id % 29 AS source"
        )
        return pack_documents(docs, 10, pool_size=250).collect()

    pieces = pack_and_collect(1)
    assert sorted(pieces) == sorted(pack_and_collect(7))
    assert Counter(piece.doc_id for piece in pieces) == Counter(
        n if n % 3 else -1 for n in range(3001)
    )
    assert max(Counter(piece.bin_id >> 32 for piece in pieces).values()) < 300
    validate_bins(pieces, 10)


def test_pieces_concatenate_to_original_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(f" {generate_prose(n, n)}\n" for n in (7, 8, 9, 16, 20_001)),
    ]
    docs = create_documents_df(spark, texts)
    pieces = (
        with_piece_texts(pack_documents(docs, 8), docs, 8).orderBy("piece").collect()
    )
    validate_bins(pieces, 8)
    for doc_id, text in enumerate(texts):
        *full_pieces, last_piece = doc_pieces = [
            piece for piece in pieces if piece.doc_id == doc_id
        ]
        assert "".join(piece.text for piece in doc_pieces) == (text or "")
        assert all(
            piece.n_tokens == len(words_of(piece.text)) == 8 for piece in full_pieces
        )
        assert (last_piece.doc_offset, last_piece.n_tokens) == (
            8 * len(full_pieces),
            len(words_of(last_piece.text)) + 1,
        )


def test_assemble_sequences_preserves_piece_order(spark):
    docs = create_documents_df(spark, ["a b c d e", "f", "g h"])
    sequences_df = assemble_sequences(
        with_piece_texts(pack_documents(docs, 4), docs, 4)
    ).drop("bin_id")
    assert collect_sorted_rows(sequences_df) == [
        (3, [2], ["g h"]),
        (4, [0, 1], ["e", "f"]),
        (4, [0], ["a b c d "]),
    ]


def test_handles_edge_case_dataframes(spark):
    docs = corpus.with_clashing_columns(
        corpus.table(spark, [(None, "a"), (1, "b"), (1, "b"), (1, "c")])
    )
    packed_df = with_piece_texts(
        pack_documents(docs.withColumn("source", lit(None))), docs
    )
    assert collect_sorted_rows(
        packed_df.select("doc_id", "text")
    ) == collect_sorted_rows(docs.select("doc_id", "text"))
    assert len(validate_bins(packed_df.collect(), BIN_CAPACITY)) == 2
    assert [
        piece.n_tokens for piece in pack_documents(docs, length=lit(None)).collect()
    ] == [0] * 4
    assert (
        with_piece_texts(pack_documents(docs.limit(0)), docs.limit(0)).collect() == []
    )


def test_plan_packs_all_tokens_with_high_bin_utilization(spark, data_dir):
    pieces = plans.best_fit_packing(spark, data_dir).collect()
    token_counts = defaultdict(int)
    for piece in pieces:
        token_counts[piece.doc_id] += piece.n_tokens
    assert token_counts == {
        doc_id: len(words_of(text)) + 1
        for doc_id, text in corpus.read_stored_texts(data_dir).items()
    }
    assert sum(token_counts.values()) > 0.97 * BIN_CAPACITY * len(
        validate_bins(pieces, BIN_CAPACITY)
    )
