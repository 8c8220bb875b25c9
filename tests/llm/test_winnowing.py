"""Tests for winnowing against a reference and for its detection guarantee, on synthetic text."""

from base64 import b64decode

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    make_docs_df,
    make_edge_case_rows,
    generate_text,
    runs,
    get_valid_docs,
)
from tripmill.llm.texts import Texts
from tripmill.llm.winnowing import WinnowingConfig, compare_texts, fingerprint_documents
from tripmill.sources.tables import create_local_dataframe


def reference_winnowing(text: str, config: WinnowingConfig) -> list[tuple[int, int]]:
    _, hashes = WinnowingConfig(config.gram, 1).select(Texts.of(pa.array([text])))
    candidates = [(value, -pos) for pos, value in enumerate(hashes.tolist())]
    windows = runs(candidates, min(config.window, len(candidates))) if text else []
    return sorted({(-pos, value) for value, pos in map(min, windows)})


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(st.text("aé", max_size=40), max_size=6),
    st.integers(1, 5),
    st.integers(1, 9),
)
def test_selects_rightmost_minimum_hash_in_each_window(
    strings, ngram_size, window_size
):
    config = WinnowingConfig(ngram_size, window_size)
    texts = Texts.of(pa.array(strings, pa.string()))
    expected = [
        (offset + pos, value)
        for offset, text in zip(texts.offsets, strings)
        for pos, value in reference_winnowing(text, config)
    ]
    assert list(zip(*config.select(texts))) == expected


def test_handles_edge_case_rows(spark):
    rows = sorted(
        fingerprint_documents(make_docs_df(spark, make_edge_case_rows())).collect()
    )
    decoded_hashes = [
        np.frombuffer(b64decode(row.fingerprint), np.uint64) for row in rows
    ]
    assert [row.hashes for row in rows] == [
        hashes.view(np.int64).tolist() for hashes in decoded_hashes
    ]
    actual = [
        (row.doc_id, list(zip(row.positions, hashes)))
        for row, hashes in zip(rows, decoded_hashes)
    ]
    expected = [
        (doc_id, reference_winnowing(text, WinnowingConfig()))
        for doc_id, text in get_valid_docs(make_edge_case_rows())
    ]
    assert sorted(actual) == sorted(expected)


def test_detects_and_locates_shared_passage_at_guarantee_threshold(spark):
    passage = (
        generate_text("shared", 30)
        .encode("ascii", "ignore")[: WinnowingConfig().guarantee]
        .decode()
    )
    texts = [
        f"{generate_text(seed, seed)}{passage}{generate_text(-seed, seed % 7)}"
        for seed in range(60)
    ]
    aligned_fingerprints = []
    for row in fingerprint_documents(make_docs_df(spark, enumerate(texts))).collect():
        passage_start = texts[row.doc_id].encode().index(passage.encode())
        aligned_fingerprints.append(
            {
                (pos - passage_start, value)
                for pos, value in zip(row.positions, row.hashes)
            }
        )
    assert set.intersection(*aligned_fingerprints)


def test_similarity_reflects_text_overlap(spark):
    text = generate_text("one", 600)
    other_text = generate_text("other", 600)
    pairs = [(text, text), (text, text[:2700] + other_text[:2700]), (text, other_text)]
    pairs += [(None, ""), ("a", None)]
    schema = "number int, left string, right string, near_right string"
    pairs_df = create_local_dataframe(
        spark, [(i, *pair, "old") for i, pair in enumerate(pairs)], schema
    )
    actual = sorted(compare_texts(pairs_df, "left", ["right"]).collect())
    assert [round(row.near_right, 1) for row in actual] == [1, 0.3, 0, 1, 0]
    assert (
        actual[0].left_fingerprint
        == actual[0].right_fingerprint
        != actual[1].right_fingerprint
    )


def test_handles_empty_input(spark):
    assert fingerprint_documents(make_docs_df(spark, [])).collect() == []
