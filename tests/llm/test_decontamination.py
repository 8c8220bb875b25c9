"""Test decontamination against a brute-force n-gram search on synthetic text."""

import re
from collections import defaultdict

import pytest

from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    ascii_lower,
    make_docs_df,
    make_edge_case_rows,
    generate_text,
    runs,
    get_valid_docs,
)
from tripmill.llm.decontamination import BLOCK_BYTES, find_contamination
from tripmill.sources.tables import create_local_dataframe

QUESTION = generate_text("question", 30)
TEMPLATE = "which of the following is the best answer to this"
BENCHMARK_ITEMS = [
    (2, QUESTION),
    (10, QUESTION),
    (10, QUESTION),
    (10, generate_text("second text of an id", 10)),
    (3, "Solo"),
    (4, "two, words"),
    (5, "just three WORDS"),
    (6, "la " * 12),
    (7, None),
    (8, "?!"),
    (None, "an item without an id"),
    *((number, f"{TEMPLATE} {number}") for number in range(100, 130)),
]


def reference_contamination(rows, items):
    def tokenize(text):
        return tuple(
            re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", ascii_lower(text or ""))
        )

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := tokenize(text):
            for ngram in runs(words, min(len(words), 10)):
                item_ids_by_ngram[ngram] |= set() if item_id is None else {str(item_id)}
    for doc_id, text in get_valid_docs(rows):
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for width in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(runs(words, width)):
                if ngram in item_ids_by_ngram:
                    matched_positions |= set(range(start, start + width))
                    matched_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(words), sorted(matched_positions), sorted(matched_ids), bool(
            matched_positions
        )


@pytest.mark.parametrize(
    "items, block_bytes",
    [(BENCHMARK_ITEMS, BLOCK_BYTES), (BENCHMARK_ITEMS, 900), ([], 900)],
)
def test_matches_reference_with_single_or_multiple_blocks(
    spark, many_shards, items, block_bytes
):
    words = QUESTION.split()
    texts = [
        " ".join(words[start : start + length])
        for start in (0, 7)
        for length in (9, 10, 23)
    ]
    texts += [
        " ".join(words[:5]),
        " ".join(words[5:10]),
        "-".join(words).replace("k", "K"),
    ]
    texts += [
        "solo_",
        "soloist",
        "Two words; just three words",
        "three words",
        "la " * 9,
    ]
    texts += [
        "la " * 200,
        TEMPLATE,
        f"So, {TEMPLATE} 107?",
        "Here: an item without an id.",
    ]
    rows = [*enumerate(texts), (1, texts[1]), *make_edge_case_rows()]
    benchmark = create_local_dataframe(spark, items, "item_id long, text string")
    result = find_contamination(
        make_docs_df(spark, rows), benchmark, block_bytes=block_bytes
    )
    assert_rows_equal(result, reference_contamination(rows, items))


def test_empty_input_returns_no_rows(spark):
    benchmark = create_local_dataframe(
        spark, BENCHMARK_ITEMS, "item_id long, text string"
    )
    assert find_contamination(make_docs_df(spark, []), benchmark).collect() == []
