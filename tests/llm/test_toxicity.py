"""Tests for the CRF against brute force and the model on held-out rows. Insults are synthetic."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpora import (
    mutate_text,
    make_docs_df,
    make_edge_case_rows,
    generate_text,
    get_valid_docs,
)
from tripmill.llm.crf import forward_backward
from tripmill.llm.toxicity import fit_from_labels, fit_from_spans, score_toxicity
from tripmill.sources.tables import create_local_dataframe

INSULTS = ["grumph", "snörk", "blagwort", "blagwit", "blagwurst"]


@pytest.mark.parametrize("transition", [-4.0, 0.0, 6.0])
def test_marginals_match_brute_force_enumeration(transition):
    scores = np.random.default_rng(0).normal(-3, 5, 21)
    offsets = np.array([0, 1, 1, 11, 21])
    expected = []
    for start, end in pairwise(offsets):
        tag_sequences = np.array(list(product([0, 1], repeat=end - start)), float)
        toxic_pairs = tag_sequences * np.pad(tag_sequences, [(0, 0), (0, 1)])[:, 1:]
        weights = np.exp(
            tag_sequences @ scores[start:end] + transition * toxic_pairs.sum(axis=1)
        )
        expected.append(
            np.array([weights @ tag_sequences, weights @ toxic_pairs]) / weights.sum()
        )
    assert np.allclose(
        forward_backward(scores, transition, offsets), np.hstack(expected)
    )


def test_learns_toxic_spans_from_document_labels(spark, many_shards):
    rng, texts, labels = random.Random(0), [], []
    for i in range(300):
        words = generate_text(i, rng.randrange(5, 120)).split()
        for _ in range(3 * (i % 5 == 0)):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        texts.append(" ".join(words))
        labels.append((i, int(i % 5 == 0)))
    # Rare benign words in a heavily duplicated toxic document must not be learned as toxic.
    duplicated_text = (
        f"grumph quince snörk {generate_text('copied', 200, vocabulary=10**7)} medlar"
    )
    texts += [mutate_text(duplicated_text, seed, 1) for seed in range(12)]
    labels += [(i, 1) for i in range(300, len(texts))]
    labels += [(None, 1), (1, None), (5, 0), (5, 1), (9001, 1), (10**6, 0)]
    train_df = make_docs_df(spark, [*enumerate(texts), *make_edge_case_rows()])
    model = fit_from_labels(
        train_df, create_local_dataframe(spark, labels, "doc_id long, toxic int")
    )

    toxic_text = f"😀 {generate_text('a', 30)}, Grumph snörk! {generate_text('b', 900)} blagwibble"
    rows = [
        (1, toxic_text),
        (2, f"quince {generate_text('c', 60)} medlar"),
        *make_edge_case_rows(),
    ]
    predictions = sorted(score_toxicity(make_docs_df(spark, rows), model).collect())
    assert [row.doc_id for row in predictions] == [
        doc_id for doc_id, _ in get_valid_docs(rows)
    ]
    assert all(
        0 <= row.score <= 1 and (row.n_words or row.score == 0) for row in predictions
    )
    toxic_row, *false_positives = [row for row in predictions if row.score >= 0.5]
    assert [row[:4] for row in false_positives] == []
    assert [toxic_text[start:end] for start, end in toxic_row.spans] == [
        "Grumph snörk",
        "blagwibble",
    ]


def test_word_toxicity_depends_on_context(spark):
    rows = [
        (f"é {generate_text(n, 3)} ", "utter turnip", f" {generate_text(-n, 3)}")
        for n in range(60)
    ]
    annotated = [("".join(row), [(len(row[0]), len(row[0] + row[1]))]) for row in rows]
    annotated += [
        (f"{generate_text(n, 4)} turnip {generate_text(-n, 4)}", []) for n in range(240)
    ] + [(None, None)]
    schema = "text string, spans array<struct<start: int, end: int>>"
    model = fit_from_spans(create_local_dataframe(spark, annotated, schema))
    docs_df = make_docs_df(
        spark, [(1, "you utter turnip now"), (2, "a boiled turnip now")]
    )
    predictions = sorted(score_toxicity(docs_df, model).collect())
    assert [(row.score >= 0.5, row.spans) for row in predictions] == [
        (True, [(4, 16)]),
        (False, []),
    ]


def test_empty_training_set_yields_low_scores(spark):
    model = fit_from_labels(
        make_docs_df(spark, []),
        create_local_dataframe(spark, [], "doc_id long, toxic int"),
    )
    assert score_toxicity(make_docs_df(spark, []), model).collect() == []
    assert (
        max(
            row.score
            for row in score_toxicity(
                make_docs_df(spark, make_edge_case_rows()), model
            ).collect()
        )
        < 0.1
    )
