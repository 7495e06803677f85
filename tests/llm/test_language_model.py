import math
import random
import tracemalloc
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tablegate.frames import create_local_dataframe
from tablegate.llm import plans
from tablegate.llm.language_model import ClassBigramModel, _count_words
from tablegate.llm.word_classes import Clustering, find_best_class, exchange_clustering
from tests.builders import collect_sorted_rows
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    lower_ascii,
    generate_prose,
    words_of,
)

END_TOKEN = None
BASE_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score")


def tokenize(text: str | None) -> list:
    return [*words_of(lower_ascii(text)), END_TOKEN]


def expected_base_metrics(text: str | None, counts: Counter, total: int) -> tuple:
    tokens = tokenize(text)
    score = sum(
        math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
        for token in tokens
    )
    return pytest.approx(
        (len(tokens), sum(token in counts for token in tokens), total, score), rel=1e-9
    )


def classes_of(spark, model: ClassBigramModel, texts: list) -> list[list[int]]:
    return [
        classes
        for _, classes in sorted(
            model.classes_of(create_documents_df(spark, texts)).collect()
        )
    ]


def track_batch_metric(spark, monkeypatch, metric_fn):
    """Patch ``mapInArrow`` and return an accumulator that sums ``metric_fn`` over all of its input batches."""
    dataframe_cls = type(spark.range(0))
    accumulator = spark.sparkContext.accumulator(0)
    original_map_in_arrow = dataframe_cls.mapInArrow

    def track_batches(batches):
        for batch in batches:
            accumulator.add(metric_fn(batch))
            yield batch

    def patched_map_in_arrow(df, function, schema):
        return original_map_in_arrow(
            df, lambda batches: function(track_batches(batches)), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", patched_map_in_arrow)
    return accumulator


def test_find_best_class_matches_brute_force():
    rng = np.random.default_rng(0)
    sequence = np.concatenate([[0], rng.integers(0, 12, 400) ** 2 // 11, [0]])

    def build_clustering(class_of: np.ndarray) -> Clustering:
        transitions = np.zeros((4, 4))
        np.add.at(transitions, (class_of[sequence[:-1]], class_of[sequence[1:]]), 1)
        return Clustering(class_of, transitions)

    initial = build_clustering(np.append(0, rng.integers(1, 4, 11)))
    for unit in np.unique(sequence)[1:]:
        context = [
            (second, True, 1) for first, second in pairwise(sequence) if first == unit
        ]
        context += [
            (first, False, 1) for first, second in pairwise(sequence) if second == unit
        ]
        candidates = [
            build_clustering(np.where(np.arange(12) == unit, target, initial.class_of))
            for target in (1, 2, 3)
        ]
        expected = 1 + np.argmax(
            [clustering.log_likelihood for clustering in candidates]
        )
        assert find_best_class(initial, unit, *map(np.array, zip(*context))) == expected


def test_sweep_keeps_exact_transition_counts_without_rescanning_all_contexts(
    spark, monkeypatch
):
    random_units = 1 + np.random.default_rng(0).integers(0, 59, 3000)
    sequence = np.concatenate(
        [random_units, np.tile([3, 4], 300), np.full(70_000, 5), [0]]
    ).astype(np.int32)
    rows_read = track_batch_metric(
        spark, monkeypatch, lambda batch: len(batch) * ("unit" in batch.schema.names)
    )
    clustering = exchange_clustering(
        create_local_dataframe(spark, [(sequence.tobytes(),)], "path binary"),
        len(sequence),
        60,
        6,
        sweeps=1,
    )

    expected_transitions = np.zeros((6, 6))
    np.add.at(
        expected_transitions,
        (clustering.class_of[np.roll(sequence, 1)], clustering.class_of[sequence]),
        1,
    )
    assert (clustering.class_of[1:] != 1 + np.arange(59) % 5).sum() > 10
    assert (clustering.transitions == expected_transitions).all()
    assert 60 < rows_read.value <= 3 * 60


def test_count_words_is_exact_with_bounded_memory_on_large_batch():
    texts = [
        " ".join(f"a b {number}" for number in range(start, start + 1000))
        for start in range(0, 700_000, 1000)
    ]
    batch = pa.record_batch({"text": pa.array(texts, pa.binary())})
    tracemalloc.start()
    try:
        partial_counts = pa.Table.from_batches(_count_words([batch]))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    totals = partial_counts.group_by("word").aggregate([("n", "sum")])
    assert Counter(totals["n_sum"].to_pylist()) == {1: 700_000, 700_000: 2}
    assert peak_bytes < 64 * 2**20


def test_fit_limits_arrow_batch_size_for_long_texts(spark, monkeypatch):
    docs = spark.range(12, numPartitions=1).selectExpr(
        "repeat(concat(id, repeat('x', 50), ' '), 20000) AS text"
    )
    oversized_batches = track_batch_metric(
        spark, monkeypatch, lambda batch: int(batch.nbytes > 6 * 2**20)
    )
    model = ClassBigramModel.fit(docs, classes=3, sweeps=0)
    assert model.clustering.transitions.sum() == 12 * 20_001
    assert oversized_batches.value == 0


def test_exchange_clustering_recovers_parts_of_speech_of_toy_grammar(spark):
    parts_of_speech = [
        ["the", "a", "my"],
        ["cat", "dog", "hen", "fox"],
        ["runs", "sleeps", "eats"],
    ]
    rng = random.Random(0)
    texts = [
        " ".join(rng.choice(words) for words in parts_of_speech * 5) for _ in range(40)
    ]
    model = ClassBigramModel.fit(create_documents_df(spark, texts), classes=4, sweeps=5)
    actual = classes_of(spark, model, [" ".join(words) for words in parts_of_speech])
    assert sorted(map(sorted, map(set, actual))) == [[1], [2], [3]]


@pytest.mark.parametrize("max_frequent_words", [30, 2**19])
def test_distinguishes_low_ranked_words_with_same_suffix(spark, max_frequent_words):
    texts = [" ".join(f"w{number}" for number in range(4200))] * 21 + [
        "the king sleeps",
        "sing a song",
    ] * 20
    texts += ["the sleeps", "a song"] * 2
    model = ClassBigramModel.fit(
        create_documents_df(spark, texts),
        sweeps=1,
        max_frequent_words=max_frequent_words,
    )
    king_class, sing_class, unseen_class, other_unseen_class = classes_of(
        spark, model, ["king sing ring wing"]
    )[0]
    assert king_class != sing_class and unseen_class == other_unseen_class
    assert model.lexicon.solo_words == 4206


def test_join_and_broadcast_lookups_produce_same_clustering(spark):
    docs = create_documents_df(spark, [generate_prose(seed, 120) for seed in range(12)])
    joined, broadcast = (
        ClassBigramModel.fit(
            docs, classes=5, min_solo_count=3, sweeps=1, max_frequent_words=limit
        ).clustering
        for limit in (1, 2**19)
    )
    assert (joined.class_of == broadcast.class_of).all() and (
        joined.transitions == broadcast.transitions
    ).all()


@pytest.mark.parametrize("max_frequent_words", [30, 2**19])
def test_scores_match_reference_implementation(spark, max_frequent_words):
    train_texts = [*EDGE_CASE_TEXTS, *(generate_prose(seed, 120) for seed in range(12))]
    texts = [*train_texts, generate_prose(50, 60_000), "never seen before", "THE the"]
    model = ClassBigramModel.fit(
        create_documents_df(spark, train_texts),
        classes=5,
        min_solo_count=3,
        sweeps=1,
        max_frequent_words=max_frequent_words,
    )
    class_sequences = [[0, *classes, 0] for classes in classes_of(spark, model, texts)]
    emission_counts = Counter(
        pair
        for text, sequence in zip(train_texts, class_sequences)
        for pair in zip(sequence[1:], tokenize(text))
    )
    transition_counts = Counter(
        bigram
        for sequence in class_sequences[: len(train_texts)]
        for bigram in pairwise(sequence)
    )
    tokens_per_class = Counter(class_id for class_id, _ in emission_counts.elements())
    words_per_class = Counter(class_id for class_id, _ in emission_counts)
    words_per_class[0] = 0

    def log_probability(prev_class_id: int, class_id: int, token: str | None) -> float:
        transition_prob = (transition_counts[prev_class_id, class_id] + 0.5) / (
            tokens_per_class[prev_class_id] + 0.5 * 5
        )
        return math.log10(
            transition_prob
            * (emission_counts[class_id, token] + 0.5)
            / (tokens_per_class[class_id] + 0.5 * (words_per_class[class_id] + 1))
        )

    counts = Counter(token for text in train_texts for token in tokenize(text))
    actual = collect_by_id(
        model.score(create_documents_df(spark, texts)), *BASE_COLUMNS, "score"
    )
    for doc_id, (text, sequence) in enumerate(zip(texts, class_sequences)):
        assert actual[doc_id][:4] == expected_base_metrics(text, counts, counts.total())
        assert actual[doc_id][4] == pytest.approx(
            sum(map(log_probability, sequence, sequence[1:], tokenize(text))), rel=1e-9
        )


def test_frequent_words_do_not_skew_vocabulary_join(spark, capsys):
    long_word = "é" * 500
    train_texts = [
        f"{long_word} {long_word} {seed}{long_word} {generate_prose(seed, 9)}"
        for seed in range(12)
    ]
    model = ClassBigramModel.fit(
        create_documents_df(spark, train_texts),
        classes=3,
        sweeps=0,
        max_frequent_words=20,
    )
    assert model.lexicon.frequent.value["n"][0].as_py() == 24
    assert max(len(row.word) for row in model.vocabulary.collect()) <= 64

    texts = [f"{text} {f'unseen 3{long_word} ' * 50}" for text in train_texts]
    scores_df = model.score(create_documents_df(spark, texts))
    scores_df.explain()
    assert b"unseen".hex().upper() in capsys.readouterr().out
    counts = Counter(token for text in train_texts for token in tokenize(text))
    assert collect_by_id(scores_df, *BASE_COLUMNS) == {
        n: expected_base_metrics(text, counts, counts.total())
        for n, text in enumerate(texts)
    }


def test_handles_edge_case_dataframes(spark):
    docs = corpus.with_clashing_columns(
        corpus.table(spark, [(None, None), (1, "a b"), (1, "a b")])
    )
    untrained_model = ClassBigramModel.fit(docs.limit(0), classes=10)
    scores_df = untrained_model.score(docs).select("doc_id", *BASE_COLUMNS, "score")
    assert collect_sorted_rows(scores_df) == [
        pytest.approx(row)
        for row in [(1, 3, 0, 0, 0, -3)] * 2 + [(None, 1, 0, 0, 0, -1)]
    ]
    assert untrained_model.score(docs.limit(0)).collect() == []


def test_plan_has_exact_counts_and_beats_unigram_perplexity_on_held_out_set(
    spark, data_dir
):
    texts = corpus.read_stored_texts(data_dir)
    held_out = {doc_id for doc_id in texts if corpus.assign_fold(doc_id) == 1}
    counts = Counter(
        token
        for doc_id, text in texts.items()
        if doc_id not in held_out
        for token in tokenize(text)
    )
    actual = collect_by_id(
        plans.language_model_scores(spark, data_dir), *BASE_COLUMNS, "score", "held_out"
    )
    total = counts.total()
    assert {doc_id for doc_id, row in actual.items() if row[5]} == held_out
    assert {doc_id: row[:4] for doc_id, row in actual.items()} == {
        n: expected_base_metrics(texts[n], counts, total) for n in texts
    }
    n_tokens, _, _, base_score, score, _ = np.sum(
        [actual[doc_id] for doc_id in held_out], axis=0
    )
    assert 10 ** (-score / n_tokens) < 0.7 * 10 ** (-base_score / n_tokens)
