import math

import numpy as np
import pytest

from tablegate.frames import create_local_dataframe
from tablegate.llm import plans
from tablegate.llm.classifier import FtrlOptimizer, TextClassifier
from tests.builders import evaluate_column_function
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_low_quality_text,
    generate_prose,
)

TEXTS = [
    generate_prose(seed, 80) if seed % 4 else generate_low_quality_text(seed, 80)
    for seed in range(120)
]
LABELS = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(120)]


def create_labels_df(spark, rows=LABELS):
    return create_local_dataframe(spark, rows, "doc_id long, label int")


def test_ftrl_without_regularization_matches_adagrad():
    optimizer = FtrlOptimizer(alpha=0.3, beta=1, l1=0, l2=0)
    rng = np.random.default_rng(0)
    z, n, weights, squared_gradient_sums = np.zeros((4, 5))
    for label in rng.integers(0, 2, 50):
        feature_indices = rng.choice(5, 3, replace=False)
        values = rng.random(3)
        optimizer.update(z, n, feature_indices, values, label)
        gradient = (
            1 / (1 + math.exp(-weights[feature_indices] @ values)) - label
        ) * values
        squared_gradient_sums[feature_indices] += gradient**2
        weights[feature_indices] -= (
            0.3 / (1 + np.sqrt(squared_gradient_sums[feature_indices])) * gradient
        )
    assert optimizer.weights(z, n) == pytest.approx(weights)


def test_sharded_training_yields_same_sparse_model_for_any_partitioning(spark):
    models = [
        TextClassifier.fit(
            create_documents_df(spark, TEXTS, n),
            create_labels_df(spark),
            examples_per_shard=40,
        )
        for n in (1, 5)
    ]
    weights = models[0].weights.value
    assert (weights == models[1].weights.value).all()
    assert (
        0
        < np.count_nonzero(weights)
        < len(set(models[0].features.of([t.encode() for t in TEXTS])[1])) / 4
    )
    unseen_texts = [
        generate_prose(200, 300_000),
        generate_prose(201, 30),
        generate_low_quality_text(202, 30),
        generate_low_quality_text(204, 900),
    ]
    scores = evaluate_column_function(spark, models[0].probability, unseen_texts)
    assert [score > 0.5 for score in scores] == [True, True, False, False]


def test_byte_limit_splits_examples_into_more_shards(spark):
    shard_bytes = len("".join(TEXTS).encode()) // 3 + 1
    weights_by_bytes, weights_by_count = (
        TextClassifier.fit(
            create_documents_df(spark, TEXTS),
            create_labels_df(spark),
            epochs=1,
            **shard_limit,
        ).weights.value
        for shard_limit in (
            {"bytes_per_shard": shard_bytes},
            {"examples_per_shard": 40},
        )
    )
    assert (weights_by_bytes == weights_by_count).all()


def test_classifier_is_sensitive_to_word_order(spark):
    texts = ["dog bites man", "man bites dog"] * 20
    model = TextClassifier.fit(
        create_documents_df(spark, texts),
        create_labels_df(spark, [(n, n % 2) for n in range(40)]),
    )
    negative_score, positive_score = evaluate_column_function(
        spark, model.probability, texts[:2]
    )
    assert negative_score < 0.3 and positive_score > 0.7


def test_handles_edge_case_dataframes(spark):
    baseline_model = TextClassifier.fit(
        create_documents_df(spark, TEXTS),
        create_labels_df(spark),
        max_examples=50,
        epochs=1,
    )
    docs = corpus.with_clashing_columns(
        corpus.table(spark, [*enumerate(TEXTS), *enumerate(TEXTS), (None, "x")])
    )
    edge_case_labels = corpus.with_clashing_columns(
        create_labels_df(
            spark, [*LABELS, *LABELS, (None, 1), (1, None), (2, 7), (0, 1)]
        )
    )
    edge_case_model = TextClassifier.fit(
        docs, edge_case_labels, max_examples=50, epochs=1
    )
    assert (edge_case_model.weights.value == baseline_model.weights.value).all()
    scores = evaluate_column_function(
        spark, edge_case_model.probability, EDGE_CASE_TEXTS
    )
    assert (
        all(0 <= score <= 1 for score in scores) and scores[0] == scores[1] == scores[2]
    )

    untrained_model = TextClassifier.fit(docs.limit(0), create_labels_df(spark))
    assert set(
        evaluate_column_function(spark, untrained_model.probability, EDGE_CASE_TEXTS)
    ) == {0.5}
    assert docs.limit(0).select(untrained_model.probability()).collect() == []


def test_plan_is_accurate_on_held_out_set_without_label_leakage(
    spark, data_dir, tmp_path
):
    labels = dict(corpus.read_stored_rows(data_dir, "labels", "doc_id", "quality"))
    held_out = {
        doc_id: label
        for doc_id, label in labels.items()
        if corpus.assign_fold(doc_id) == 0 and label is not None
    }
    predictions = collect_by_id(
        plans.quality_classifier(spark, data_dir), "held_out", "score", "predicted"
    )
    assert predictions.keys() == corpus.read_stored_texts(data_dir).keys()
    assert all(
        row[0] == (corpus.assign_fold(doc_id) == 0) and row[2] == (row[1] >= 0.3)
        for doc_id, row in predictions.items()
    )
    assert (
        np.mean([predictions[doc_id][2] == label for doc_id, label in held_out.items()])
        >= 0.97
    )

    flipped_labels = labels | {doc_id: 1 - label for doc_id, label in held_out.items()}
    create_local_dataframe(
        spark, flipped_labels.items(), "doc_id long, quality int"
    ).write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    assert (
        collect_by_id(
            plans.quality_classifier(spark, str(tmp_path)),
            "held_out",
            "score",
            "predicted",
        )
        == predictions
    )
