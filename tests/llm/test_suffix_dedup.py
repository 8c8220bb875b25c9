"""Tests for suffix-array deduplication against a brute-force reference, on synthetic text."""

import random

import pytest

from tests.llm.corpora import (
    mutate_text,
    make_docs_df,
    make_edge_case_rows,
    generate_text,
    reference_repeated_bytes,
)
from tripmill.llm.suffix_dedup import remove_repeated_bytes


def assert_matches_reference(spark, rows, min_length):
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in remove_repeated_bytes(
            make_docs_df(spark, rows), min_length
        ).collect()
    ]
    assert sorted(actual) == sorted(reference_repeated_bytes(rows, min_length))


def test_matches_reference_near_min_length_and_for_edge_cases(spark, many_shards):
    texts = []
    for length in (398, 399, 400, 401, 433, 900):
        for trial in range(6):
            passage = (
                generate_text((length, trial), 300)
                .encode("ascii", "ignore")
                .decode()[:length]
            )
            texts += [
                f"{generate_text((length, trial, 'a'), 9)}<{passage}>",
                f"[{passage}] and so on",
            ]
            texts += [passage] * (trial == 0)
    texts += [
        mutate_text(generate_text("family", 400), seed, seed % 4) for seed in range(40)
    ]
    texts += [
        f"{generate_text('self', 90)} | {generate_text('self', 90)}",
        "é" * 300 + "a",
        "é" * 200 + "è",
    ]
    texts += [
        "-" * 400,
        "=" * 401,
        "ab" * 5000,
        "0123456789" * 300,
        generate_text("loop", 9) * 40,
    ]
    text_to_split = generate_text("across", 120)
    texts += [text_to_split, text_to_split[:300], text_to_split[300:600]]
    assert_matches_reference(spark, [*enumerate(texts), *make_edge_case_rows()], 400)


@pytest.mark.parametrize("length, letters", [(17, "ab"), (40, "abc"), (170, "abcd")])
def test_matches_reference_for_randomly_spliced_texts(
    spark, many_shards, length, letters
):
    rng = random.Random(length)
    texts = ["".join(rng.choices(letters, k=6 * length)) for _ in range(5)]
    for _ in range(150):
        parts = []
        for source in rng.choices(texts, k=rng.randint(1, 5)):
            start = rng.randrange(len(source))
            parts += [
                source[start : start + rng.randint(1, 2 * length)],
                rng.choice(letters),
            ]
        texts.append("".join(parts))
    assert_matches_reference(spark, list(enumerate(texts)), length)


def test_matches_reference_for_periodic_text_without_triggers(spark, many_shards):
    rng = random.Random(0)
    words = ["la ", "tuk ", "né ", "-", "horse ", "marmalade "]
    texts = [
        "".join(
            word * rng.choice([20, 41, 100, 134, 700])
            for word in rng.choices(words, k=n)
        )
        for n in [1, 2, 3, 9] * 15
    ]
    assert_matches_reference(spark, list(enumerate(texts)), 400)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_handles_empty_input_and_null_or_short_text(spark, rows):
    assert_matches_reference(spark, rows, 400)


def test_rejects_min_length_not_exceeding_trigger_length(spark):
    with pytest.raises(ValueError, match="longer than a trigger"):
        remove_repeated_bytes(make_docs_df(spark, []), 16)
