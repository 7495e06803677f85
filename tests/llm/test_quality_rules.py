import math
import re
import string
from collections import Counter
from itertools import pairwise

import pytest

from tablegate.llm import plans
from tablegate.llm.quality_rules import (
    LikelihoodRatio,
    evaluate_quality,
    filter_by_quality,
)
from tests.builders import collect_sorted_rows
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_low_quality_text,
    generate_prose,
    words_of,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def counts_of(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


@pytest.fixture(scope="module")
def ratio(spark):
    prose_texts = [generate_prose(seed, 150) for seed in range(40)]
    raw_df = create_documents_df(
        spark, prose_texts + [generate_low_quality_text(seed, 150) for seed in range(6)]
    )
    return LikelihoodRatio.fit(raw_df, create_documents_df(spark, prose_texts[:15]))


def test_counts_match_reference_implementation(spark, ratio):
    repeated_span = " ".join(f"r{n}" for n in range(15))
    half_repeated_text = (
        f"{repeated_span} {' '.join(f'u{n}' for n in range(30))} {repeated_span}"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "a\nb\na\na \n\n\n \n \na\r\n<b>|",
        half_repeated_text,
        half_repeated_text.replace("u7 ", ""),
    ]
    texts += [generate_prose(1, 49), generate_prose(1, 50), generate_prose(2, 400_000)]
    assert collect_by_id(
        evaluate_quality(create_documents_df(spark, texts), ratio), *COUNT_COLUMNS
    ) == dict(enumerate(map(counts_of, texts)))


def test_log_ratio_is_mean_of_smoothed_ngram_log_ratios(spark):
    def extract_ngrams(text: str) -> list:
        token_streams = (
            words_of(text),
            re.findall(f"[{re.escape(string.punctuation)}]+", text),
        )
        return [
            ngram for tokens in token_streams for ngram in (*tokens, *pairwise(tokens))
        ]

    texts = ["the cat sat. the dog sat.", "the cat ran.", "buy!! now!! the cat"]
    raw_counts, trusted_counts = (
        Counter(ngram for text in subset for ngram in extract_ngrams(text))
        for subset in (texts, texts[:1])
    )
    scale = trusted_counts.total() / raw_counts.total()
    log_ratios = [
        [
            math.log((trusted_counts[ngram] + 1) / (raw_counts[ngram] * scale + 1))
            for ngram in extract_ngrams(text)
        ]
        for text in texts
    ]
    model = LikelihoodRatio.fit(
        create_documents_df(spark, texts), create_documents_df(spark, texts[:1])
    )
    actual = collect_by_id(
        evaluate_quality(create_documents_df(spark, texts), model), "log_ratio"
    )
    assert actual == pytest.approx(
        {
            doc_id: sum(doc_ratios) / len(doc_ratios)
            for doc_id, doc_ratios in enumerate(log_ratios)
        }
    )


def test_filter_drops_unseen_low_quality_text_and_keeps_prose(spark, ratio):
    texts = [
        generate_prose(100, 60),
        generate_prose(101, 2000),
        generate_low_quality_text(102, 60),
        generate_low_quality_text(103, 300),
        generate_low_quality_text(104, 40),
    ]
    assert collect_sorted_rows(
        filter_by_quality(create_documents_df(spark, texts), ratio).select("doc_id")
    ) == [(0,), (1,)]


def test_only_count_rules_apply_without_trusted_text(spark):
    docs_df = create_documents_df(spark, [generate_low_quality_text(0, 60), "short"])
    scored_df = evaluate_quality(
        docs_df, LikelihoodRatio.fit(docs_df, docs_df.limit(0))
    )
    assert collect_by_id(scored_df, "kept", "log_ratio") == {
        0: (True, 0.0),
        1: (False, 0.0),
    }


def test_handles_edge_case_tables(spark, ratio):
    docs_df = corpus.with_clashing_columns(
        corpus.table(
            spark, [(None, generate_prose(1, 60)), *[(1, generate_prose(2, 60))] * 2]
        )
    )
    assert corpus.preserves_clashing_columns(
        evaluate_quality(docs_df, ratio), replaced=["n_words", "kept"]
    )
    assert collect_sorted_rows(
        filter_by_quality(docs_df, ratio)
    ) == collect_sorted_rows(docs_df)
    assert (
        evaluate_quality(
            docs_df.limit(0), LikelihoodRatio.fit(docs_df.limit(0), docs_df.limit(0))
        ).collect()
        == []
    )


def test_plan_matches_reference_counts_and_labels(spark, data_dir):
    actual = collect_by_id(plans.quality_rules(spark, data_dir), *COUNT_COLUMNS, "kept")
    expected = {
        doc_id: counts_of(text)
        for doc_id, text in corpus.read_stored_texts(data_dir).items()
    }
    assert {doc_id: row[:-1] for doc_id, row in actual.items()} == expected
    for doc_id, quality in corpus.read_stored_rows(
        data_dir, "labels", "doc_id", "quality"
    ):
        *_, base_failed, is_kept = actual[doc_id]
        assert quality is None or is_kept == (quality == 1 and not base_failed)
