import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tablegate.llm.batches import iter_text_chunks
from tablegate.llm.words import TokenizedTexts, coverage_mask, rolling_hashes
from tests.llm.corpus import words_of

TEXTS = st.lists(st.text("ab \n\x0b\x1cé", max_size=14), max_size=6)


@settings(max_examples=200)
@given(TEXTS)
def test_tokens_map_to_their_source_texts(texts):
    tokenized = TokenizedTexts([text.encode() for text in texts])
    token_ids, vocabulary = tokenized.encoded()
    expected = [
        (text_index, word.encode())
        for text_index, text in enumerate(texts)
        for word in words_of(text)
    ]
    assert (
        list(zip(tokenized.owner, vocabulary.take(token_ids).to_pylist())) == expected
    )


@settings(max_examples=200)
@given(TEXTS, st.integers(1, 4))
def test_window_hashes_are_equal_iff_words_are_equal(texts, length):
    tokenized = TokenizedTexts([text.encode() for text in texts])
    hashes = rolling_hashes(
        tokenized.hashes(), tokenized.windows(length), length
    ).tolist()
    windows = [
        tuple(words[start : start + length])
        for words in map(words_of, texts)
        for start in range(len(words) - length + 1)
    ]
    assert len(hashes) == len(windows)
    assert len(set(hashes)) == len(set(windows)) == len(set(zip(hashes, windows)))


def test_chunks_are_size_limited_but_never_split_a_text():
    texts = [b"12", b"", b"345", b"longer than a slab", b"6", b"7"]
    assert [chunk for _, chunk in iter_text_chunks(pa.array(texts), 5)] == [
        texts[:3],
        texts[3:4],
        texts[4:],
    ]


def test_coverage_mask_clips_out_of_bounds_spans():
    assert coverage_mask(np.array([-1, 4]), 2, 5).tolist() == [
        True,
        False,
        False,
        False,
        True,
    ]
