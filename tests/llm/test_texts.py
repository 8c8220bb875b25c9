"""Tests for the array helpers against pure-Python references, on generated strings."""

import os.path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import runs, split_words
from tripmill.llm.arrays import GOLDEN_GAMMA, spans_to_mask, merge_spans, rolling_hashes
from tripmill.llm.texts import Texts, adjacent_prefix_lengths, iter_chunks

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)
columns = st.lists(st.none() | st.text("ab \n\x00é", max_size=40), max_size=8)


def make_texts(strings: list[str | None]) -> Texts:
    return Texts.of(pa.array(["sliced off", *strings], pa.string())[1:])


@hypothesis_settings
@given(columns)
def test_words_respect_text_boundaries_and_hash_by_content(strings):
    words = make_texts(strings).words()
    expected = [split_words(text or "") for text in strings]
    actual = (
        words.texts.pieces(words.starts, words.ends).to_arrow(pa.string()).to_pylist()
    )
    assert actual == sum(expected, [])
    assert words.counts.tolist() == list(map(len, expected))
    hashes = words.hashes().tolist()
    assert len(set(zip(actual, hashes))) == len(set(actual)) == len(set(hashes))


def test_word_hashes_do_not_collide_on_thue_morse_strings():
    bits = [i.bit_count() % 2 for i in range(1 << 15)]
    texts = make_texts(
        ["".join(letters[bit] for bit in bits) for letters in ("ab", "ba")]
    )
    assert len(set(texts.words().hashes())) == 2


@hypothesis_settings
@given(st.lists(st.integers(0, 2**64 - 1), max_size=30), st.integers(1, 25))
def test_rolling_hashes_match_polynomial_hash_of_each_window(values, width):
    expected = [
        sum(value * GOLDEN_GAMMA**power for power, value in enumerate(reversed(window)))
        % 2**64
        for window in runs(values, width)
    ]
    assert rolling_hashes(np.array(values, np.uint64), width).tolist() == expected


@hypothesis_settings
@given(st.lists(st.text("a\x00", max_size=30), min_size=1, max_size=8))
def test_adjacent_prefix_lengths_match_commonprefix(strings):
    expected = [len(os.path.commonprefix(pair)) for pair in runs(sorted(strings), 2)]
    assert adjacent_prefix_lengths(make_texts(sorted(strings))).tolist() == expected


def test_adjacent_spans_merge_within_but_not_across_texts():
    starts = np.array([5, 0, 2, 1, 9])
    ends = np.array([7, 2, 5, 2, 10])
    merged = merge_spans(starts, ends, np.array([0, 5, 5, 10]))
    assert np.transpose(merged).tolist() == [[0, 5], [5, 7], [9, 10]]
    assert np.flatnonzero(~spans_to_mask(10, *merged)).tolist() == [7, 8]
    remaining_texts = make_texts(["01234", None, "56789"]).without(*merged)
    assert remaining_texts.to_arrow().to_pylist() == [b"", b"", b"78"]


def test_iter_chunks_does_not_split_rows():
    strings = ["x" * 30, None, "", "yy", "z" * 9, "w"]
    chunks = list(iter_chunks([pa.record_batch({"text": strings})], "text", size=10))
    assert [chunk["text"].to_pylist() for chunk in chunks] == [
        strings[:1],
        strings[1:5],
        strings[5:],
    ]
