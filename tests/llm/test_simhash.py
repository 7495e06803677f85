import random
import re

import numpy as np
import pytest
import xxhash

from tablegate.frames import create_local_dataframe, materialize
from tablegate.llm import plans
from tablegate.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    group_near_duplicates,
    simhash,
)
from tests.builders import evaluate_column_function, sort_rows, collect_sorted_rows
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    lower_ascii,
    generate_prose,
    words_of,
)


def compute_fingerprint(text: str | None) -> int:
    words = words_of(lower_ascii(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    labels = {}
    for root in sorted(fingerprints):
        stack = [] if root in labels else [root]
        labels.setdefault(root, root)
        while stack:
            fingerprint = fingerprints[stack.pop()]
            neighbors = [
                key
                for key in fingerprints
                if key not in labels
                and (fingerprints[key] ^ fingerprint).bit_count() <= max_distance
            ]
            labels |= dict.fromkeys(neighbors, root)
            stack += neighbors
    return labels


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def test_fingerprint_is_bitwise_majority_of_shingle_hashes(spark):
    texts = [*EDGE_CASE_TEXTS, "a b c d", "a b c d e", generate_prose(0, 150_000)]
    assert evaluate_column_function(spark, simhash, texts) == [
        signed(compute_fingerprint(text)) for text in texts
    ]


@pytest.mark.parametrize(
    ("max_distance", "tile"), [(0, 1024), (1, 1024), (3, 7), (4, 16)]
)
def test_groups_match_all_pairs_comparison(spark, max_distance, tile):
    rng = random.Random(max_distance)

    def flip_random_bits(value: int, num_bits: int, bit_width: int = 64) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), num_bits))

    values = [0, 0, 2**64 - 1, 2**63, 2**63 - 1]
    for _ in range(300):
        values += [
            base_value := rng.getrandbits(64),
            flip_random_bits(base_value, max_distance + rng.randint(0, 1)),
        ]
    for _ in range(40):
        values.append(flip_random_bits(values[-1], max_distance))
    values += [
        flip_random_bits(base_value, rng.randint(2, 9), bit_width=30)
        for _ in range(250)
    ]
    rng.shuffle(values)
    fingerprints_df = create_local_dataframe(
        spark, enumerate(map(signed, values)), "doc_id long, fingerprint long"
    )
    actual = collect_by_id(
        group_fingerprints(fingerprints_df, max_distance, tile), "component_id"
    )
    assert actual == find_connected_components(dict(enumerate(values)), max_distance)


def test_keeps_one_document_per_group_in_edge_case_tables(spark):
    original = generate_prose(0, 3000)
    rows = [
        (5, original.upper().replace("É", "é")),
        *[(3, original)] * 2,
        (4, f"{original} more"),
        (6, generate_prose(1, 80)),
    ]
    docs_df = corpus.with_clashing_columns(
        corpus.table(spark, [*rows, (7, None), (8, " "), (None, original)])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert (
        deduplicated_df.dtypes == docs_df.dtypes
        and corpus.preserves_clashing_columns(deduplicated_df, replaced=[])
    )
    assert collect_sorted_rows(deduplicated_df.select("doc_id")) == [(3,), (6,), (7,)]
    assert drop_near_duplicates(docs_df.limit(0)).collect() == []


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark, capsys):
    rows = [
        *[(None, "a")] * 3,
        (None, "b"),
        (2, "b"),
        (2, "c"),
        (1, "c"),
        (1, "d"),
        (None, "e"),
    ]
    deduplicated_df = drop_near_duplicates(
        materialize(corpus.table(spark, rows), "documents")
    )
    deduplicated_df.explain()
    physical_plan = capsys.readouterr().out
    assert (
        re.search(r"WindowGroupLimit .*, Partial", physical_plan)
        and physical_plan.count("Exchange") == 3
    )
    assert collect_sorted_rows(deduplicated_df.select("text", "doc_id")) == [
        ("a", None),
        ("b", 2),
        ("c", 1),
        ("d", 1),
        ("e", None),
    ]


def test_rows_with_null_or_duplicate_ids_are_grouped_by_text(spark):
    docs_df = corpus.table(
        spark, [(None, "a"), (None, "b"), (2, "b"), (2, "c"), (1, "c")]
    )
    result_df = group_near_duplicates(docs_df).select("doc_id", "component_id")
    assert collect_sorted_rows(result_df) == sort_rows(
        (None, None), (None, 2), (2, 2), (2, 1), (1, 1)
    )


def test_plan_matches_brute_force(spark, data_dir):
    fingerprints = {
        doc_id: compute_fingerprint(text)
        for doc_id, text in corpus.read_stored_texts(data_dir).items()
    }
    expected = {
        doc_id: (f"{fingerprints[doc_id]:016x}", label)
        for doc_id, label in find_connected_components(fingerprints, 4).items()
    }
    assert (
        collect_by_id(
            plans.simhash_groups(spark, data_dir), "fingerprint", "component_id"
        )
        == expected
    )
