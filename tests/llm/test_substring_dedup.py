"""Tests for substring deduplication against a brute-force reference, on synthetic text."""

import pytest

from tests.llm.corpora import (
    mutate_text,
    make_docs_df,
    make_edge_case_rows,
    slices_outside_spans,
    generate_text,
    runs,
    merge_windows,
    get_valid_docs,
    split_words,
)
from tripmill.llm.substring_dedup import remove_repeated_passages
from tripmill.plans.inspection import extract_current_plan_tree, get_formatted_plan


def reference_substring_dedup(rows, window):
    first_seen, results = {}, []
    for doc_idx, (doc_id, text) in enumerate(get_valid_docs(rows)):
        words = tuple(split_words(text))
        ngrams = enumerate(runs(words, window))
        duplicate_starts = [
            pos
            for pos, ngram in ngrams
            if first_seen.setdefault(ngram, (doc_idx, pos)) != (doc_idx, pos)
        ]
        spans = merge_windows(duplicate_starts, window)
        kept_words = sum(slices_outside_spans(words, spans), ())
        results.append(
            (doc_id, kept_words, len(words), len(words) - len(kept_words), spans)
        )
    return results


@pytest.mark.parametrize("window", [1, 7, 20])
def test_matches_reference_for_all_alignments_and_edge_cases(
    spark, many_shards, window
):
    texts = []
    for offset in range(12):
        for length in (window - 1, window, window + 1, 60):
            passage = generate_text((offset, length), length)
            texts += [
                f"{generate_text(offset, offset)} {passage} a{offset}",
                f"b{offset}\n{passage}\tc{offset}",
            ]
    texts += [
        mutate_text(generate_text("family", 200), seed, seed % 5) for seed in range(40)
    ]
    texts += [
        "la " * 500,
        generate_text("dense", 3000, vocabulary=2),
        generate_text("family", 50).upper(),
    ]
    rows = [*((-i, text) for i, text in enumerate(texts)), *make_edge_case_rows()]
    actual = [
        (doc_id, tuple(split_words(text)), n_words, n_removed, list(map(tuple, spans)))
        for doc_id, text, n_words, n_removed, spans in remove_repeated_passages(
            make_docs_df(spark, rows), window
        ).collect()
    ]
    assert sorted(actual) == sorted(reference_substring_dedup(rows, window))


def test_preserves_remaining_whitespace_and_scans_input_once(
    spark, many_shards, tmp_path
):
    rows = [
        (1, " a b  c\n"),
        (2, "x\n\na b\tc y\n a b c "),
        (3, generate_text("filler", 9000)),
    ]
    make_docs_df(spark, rows).write.parquet(str(tmp_path / "docs"))
    deduped_df = remove_repeated_passages(spark.read.parquet(str(tmp_path / "docs")), 3)
    assert [row.text for row in sorted(deduped_df.collect())[:2]] == [
        " a b  c\n",
        "x\n\ny\n ",
    ]
    assert (
        extract_current_plan_tree(get_formatted_plan(deduped_df)).count("Scan parquet")
        == 1
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    actual = remove_repeated_passages(make_docs_df(spark, rows)).collect()
    assert actual == [(1, "", 0, 0, [])] * len(rows)
