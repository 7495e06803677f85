"""Tests for license scanning. The copyright holders and products in these notices are fictional."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablegate.llm import plans
from tablegate.llm.licenses import Automaton, scan_licenses
from tablegate.llm.words import TokenizedTexts
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    lower_ascii,
    generate_prose,
)

LICENSE_FAMILIES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
BASE_COLUMNS = ("n_words", "n_base", "first_word", "last_word", "base_labels")
GPL_HEADER = """
 * Widgetizer is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.
"""


def base_of(text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    phrases = [(phrase.split(), label) for phrase, label in LICENSE_FAMILIES.items()]
    matches = [
        (start, label)
        for phrase_words, label in phrases
        for start in range(len(words))
        if words[start : start + len(phrase_words)] == phrase_words
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


@settings(max_examples=1000)
@given(st.lists(st.sampled_from("abcd"), max_size=8))
@pytest.mark.parametrize(
    ("template", "pattern"),
    [
        ("a [b [c]] d", "a(bc?)?d"),
        ("[a] b <x:3> b", "a?b.{1,3}b"),
        ("a [<x:2> c] [c] a", "a(.{1,2}c)?c?a"),
    ],
)
def test_automaton_matches_equivalent_regex(template, pattern, letters):
    match = Automaton.compile("t", template).match(
        TokenizedTexts([" ".join(letters).encode()]), 0, len(letters)
    )
    assert (match is not None) == bool(re.match(pattern, "".join(letters)))
    assert match is None or re.fullmatch(pattern, "".join(letters[: match[0]]))


@pytest.mark.parametrize(
    "template", ["", "[a]", "<x:2> a", "a [b", "a ] b", "a <x> b", "a <x:0>"]
)
def test_rejects_invalid_templates(template):
    with pytest.raises(ValueError, match="Template t"):
        Automaton.compile("t", template)


def test_mandatory_wording_must_match_exactly(spark):
    expected = {
        GPL_HEADER: ["gpl-2.0", "gpl"],
        GPL_HEADER.replace("can", "cannot"): ["gpl"],
        GPL_HEADER.replace("either version 2", "version 3"): ["gpl-3.0", "gpl"],
        "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0", "cc-by"],
        "LICENSED under a Creative Commons Attribution-ShareAlike 3.0 Unported License": [
            "cc-by-sa-3.0"
        ],
        "Licensed under the Apache License, Version 1.1": ["apache"],
        "Copyright (c) 2020 Example Widgets Ltd. All rights reserved.": [
            "all-rights-reserved"
        ],
        "they submit licenses, émit license, cc\xa0by": [],
    }
    actual = collect_by_id(
        scan_licenses(create_documents_df(spark, expected)), "matches.label"
    )
    assert actual == dict(enumerate(expected.values()))


def test_matches_have_spans_and_never_cross_document_boundaries(spark):
    texts = [
        "x a q r c d a",
        "q c",
        f"{generate_prose(0, 400_000).replace(' a ', ' ')} a q c",
    ]
    actual = collect_by_id(
        scan_licenses(create_documents_df(spark, texts, 1), [("t", "a <any:2> c [d]")]),
        "n_words",
        "matches",
    )
    num_words = actual[2][0]
    assert actual == {
        0: (7, [("t", 1, 6, 3)]),
        1: (2, []),
        2: (num_words, [("t", num_words - 3, num_words, 2)]),
    }


def test_handles_edge_case_dataframes(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "cc cc by cc-BY mit_license", "MIT license"]
    docs = corpus.with_clashing_columns(create_documents_df(spark, texts))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_by_id(
        plans.license_scan(spark, str(tmp_path)), *BASE_COLUMNS
    ) == dict(enumerate(map(base_of, texts)))
    assert corpus.preserves_clashing_columns(scan_licenses(docs), replaced=["n_words"])
    assert (
        scan_licenses(corpus.table(spark, [(None, "cc by")] * 2))
        .where("size(matches) = 1")
        .count()
        == 2
    )
    assert scan_licenses(docs.limit(0)).collect() == []


def test_plan_matches_brute_force_and_detects_license_versions(spark, data_dir):
    actual = collect_by_id(
        plans.license_scan(spark, data_dir), *BASE_COLUMNS, "labels", "score"
    )
    for doc_id, text in corpus.read_stored_texts(data_dir).items():
        *base_metrics, labels, score = actual[doc_id]
        assert tuple(base_metrics) == base_of(text)
        assert set(filter(None, base_metrics[-1].split(","))) <= set(labels.split(","))
        assert ("apache-2.0" in labels) == (
            "Apache License, Version 2.0" in (text or "")
        )
        assert 0 < score <= 1 if labels else score == 0
