import hashlib
import os
import random
import struct
from pathlib import Path

import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tablegate.llm import plans
from tablegate.llm.bpe import (
    DEFAULT_VOCABULARY,
    Tokenizer,
    merge_long_word,
    merge_short_word,
)
from tests.builders import evaluate_column_function
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_prose,
)


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer.load(spark)


def test_encoding_matches_tokenizers_library_and_round_trips(spark, tokenizer, library):
    rng = random.Random(0)
    fragments = [
        *"ab Z9'\n\t.é中😀\x85\x1c\xa0",
        "'s",
        "'LL",
        "  ",
        "<|endoftext|>",
        "<|end",
        "ing",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        generate_prose(0, 50_000),
        generate_prose(1, 20_000).replace(" ", ""),
        " " * 50_000 + "x",
    ]
    texts += ["".join(rng.choices(fragments, k=30)) for _ in range(500)]
    encoded_df = create_documents_df(spark, texts).withColumn(
        "ids", tokenizer.encode("text")
    )
    actual = collect_by_id(
        encoded_df.withColumn("back", tokenizer.decode("ids")), "ids", "back"
    )
    for doc_id, text in enumerate(texts):
        assert actual[doc_id] == (
            library.encode(text or "", add_special_tokens=False).ids,
            text or "",
        )


def test_pre_tokenization_matches_library_across_code_points(spark, tokenizer, library):
    code_points = [
        code_point for code_point in range(0x34000) if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(
            f"{chr(code_point)}'s" for code_point in code_points[start : start + 64]
        )
        for start in range(0, len(code_points), 64)
    ]
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    actual = evaluate_column_function(spark, tokenizer.encode, texts)
    assert [
        hex(ord(text[0]))
        for text, actual_ids, expected_ids in zip(texts, actual, expected)
        if actual_ids != expected_ids
    ] == []


@settings(max_examples=300)
@given(word=st.text("aeht=0 é", max_size=60))
def test_short_and_long_word_merges_are_equivalent(tokenizer, word):
    tables = tokenizer.tables.value
    token_ids = [tables["byte_ids"][byte] for byte in word.encode()]
    merge_rules = (tables["ranks"], tables["merged_ids"])
    assert merge_long_word(list(token_ids), *merge_rules) == merge_short_word(
        token_ids, *merge_rules
    )


def test_decode_handles_edge_case_token_ids(spark, tokenizer, library):
    truncated_emoji_ids = library.encode("a😀").ids[:-1]
    id_lists = [None, [], [64, None, 10**6, -5, 65], [50256], truncated_emoji_ids]
    expected = ["", "", "ab", "<|endoftext|>", library.decode(truncated_emoji_ids)]
    assert (
        evaluate_column_function(spark, tokenizer.decode, id_lists, "array<int>")
        == expected
    )


def test_handles_edge_case_dataframes(spark, tokenizer):
    docs = corpus.with_clashing_columns(
        corpus.table(spark, [(None, "a"), (1, "a"), (1, "a")])
    )
    assert docs.select(tokenizer.encode("text")).collect() == [([64],)] * 3
    assert (
        docs.limit(0).select(tokenizer.decode(tokenizer.encode("text"))).collect() == []
    )


def test_rejects_non_byte_level_vocabulary(spark):
    with pytest.raises(ValueError, match="byte-level"):
        Tokenizer.load(
            spark, str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        )


def test_plan_matches_tokenizers_library(spark, data_dir, library):
    def compute_count_and_digests(text: str | None) -> tuple:
        ids = library.encode(text or "", add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    expected = {
        doc_id: compute_count_and_digests(text)
        for doc_id, text in corpus.read_stored_texts(data_dir).items()
    }
    assert (
        collect_by_id(
            plans.bpe_tokens(spark, data_dir),
            "n_tokens",
            "ids_sha256",
            "decoded_sha256",
        )
        == expected
    )
