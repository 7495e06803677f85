import hashlib
import random

import pytest

from tablegate.llm import plans
from tablegate.llm.substring_dedup import remove_duplicate_spans
from tests.builders import sort_rows, collect_sorted_rows
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_prose,
    words_of,
)


def brute_force_dedup(
    texts: dict[int, str | None], window: int
) -> dict[int, list[str]]:
    seen_ngrams, kept_words_by_id = set(), {}
    for doc_id in sorted(texts):
        words, removed_positions = words_of(texts[doc_id]), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen_ngrams:
                removed_positions.update(range(start, start + window))
            seen_ngrams.add(ngram)
        kept_words_by_id[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
    return kept_words_by_id


def generate_unique_words(prefix: str, num_words: int) -> str:
    return " ".join(f"{prefix}{n}" for n in range(num_words))


def assert_matches_brute_force(
    spark, texts: dict, window: int, partitions: int, **options
) -> None:
    result_df = remove_duplicate_spans(
        corpus.table(spark, texts.items(), partitions), window, **options
    )
    actual = collect_by_id(result_df, "n_words", "n_removed", "kept_text")
    expected = brute_force_dedup(texts, window)
    assert {doc_id: words_of(row[2]) for doc_id, row in actual.items()} == expected
    assert all(
        n_words - n_removed == len(expected[doc_id])
        for doc_id, (n_words, n_removed, _) in actual.items()
    )


@pytest.mark.parametrize(
    ("window", "alphabet", "partitions"),
    [(1, 300, 2), (4, 7, 1), (7, 3, 8), (20, 2, 5)],
)
def test_removes_random_duplicates_at_any_alignment(
    spark, window, alphabet, partitions
):
    rng = random.Random(window)
    texts = {
        rng.randint(-(2**62), 2**62): " ".join(
            str(int(rng.random() ** 2 * alphabet)) for _ in range(length)
        )
        for length in range(0, 130, 2)
    }
    assert_matches_brute_force(spark, texts, window, partitions, bucket_bytes=900)


def test_detects_window_length_duplicates_at_all_offsets_across_partitions(spark):
    texts = {}
    for case in range(100):
        for copy_index, offset in enumerate(divmod(case, 10)):
            doc_prefix = f"{case}.{copy_index}."
            texts[2 * case + copy_index] = (
                f"{generate_unique_words(doc_prefix, offset)} {generate_unique_words(f'{case}p', 20)} {doc_prefix} {generate_unique_words(f'{case}q', 19)}"
            )
    assert_matches_brute_force(spark, texts, 20, partitions=16)


def test_detects_duplicate_when_anchor_block_first_occurs_in_another_context(spark):
    block = generate_unique_words("b", 10)
    passage = f"{generate_unique_words('l', 5)} {block} {generate_unique_words('r', 5)}"
    texts = {
        1: f"{block} {generate_unique_words('x', 30)}",
        2: f"{generate_unique_words('y', 5)} {passage}",
        3: f"z {passage}",
    }
    assert collect_by_id(
        remove_duplicate_spans(corpus.table(spark, texts.items())), "n_removed"
    ) == {1: 0, 2: 0, 3: 20}


def test_handles_edge_case_long_and_heavily_duplicated_texts(spark):
    duplicated_texts = [
        f"{generate_unique_words(f'{n}.', n % 13)} {generate_prose(0, 60)}"
        for n in range(600)
    ]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "a " * 500,
                f"{generate_prose(1, 200_000)} {generate_prose(1, 150_000)} end",
                *duplicated_texts,
            ]
        )
    )
    assert_matches_brute_force(spark, texts, 20, partitions=6)


def test_removes_maximal_spans_and_preserves_whitespace(spark):
    texts = [
        "a b c d e f",
        " Keep\tthis a b c d e f\n\nand  this \n",
        "a b c\nend",
        "start\nd e f ",
        "b c d",
    ]
    actual = collect_by_id(
        remove_duplicate_spans(create_documents_df(spark, texts), 3),
        "kept_text",
        "removed_spans",
    )
    assert actual == {
        0: (texts[0], []),
        1: (" Keep\tthis\n\nand  this \n", [(2, 8)]),
        2: ("end", [(0, 3)]),
        3: ("start", [(1, 4)]),
        4: ("", [(0, 3)]),
    }


def test_handles_edge_case_tables(spark):
    rows = [
        (None, "x y z"),
        (1, "a b c"),
        (1, "a b c"),
        (2, "a b c d"),
        (2, "other words here too"),
        (3, "x y z"),
    ]
    docs_df = corpus.with_clashing_columns(corpus.table(spark, [*rows, (4, None)]))
    result_df = remove_duplicate_spans(docs_df, 3)
    expected = [(doc_id, "d" if text == "a b c d" else text) for doc_id, text in rows]
    assert collect_sorted_rows(result_df.select("doc_id", "kept_text")) == sort_rows(
        *expected, (4, None)
    )
    assert corpus.preserves_clashing_columns(result_df, replaced=["n_words"])
    assert remove_duplicate_spans(docs_df.limit(0)).collect() == []


def test_plan_matches_brute_force(spark, data_dir):
    texts = corpus.read_stored_texts(data_dir)
    expected = {
        doc_id: (
            n_words := len(words_of(texts[doc_id])),
            n_words - len(kept_words),
            hashlib.sha256(" ".join(kept_words).encode()).hexdigest(),
        )
        for doc_id, kept_words in brute_force_dedup(texts, 20).items()
    }
    assert (
        collect_by_id(
            plans.substring_dedup(spark, data_dir),
            "n_words",
            "n_removed",
            "kept_sha256",
        )
        == expected
    )
