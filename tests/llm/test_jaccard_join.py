"""Test the Jaccard similarity join against an all-pairs comparison on synthetic text."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    mutate_text,
    make_docs_df,
    make_edge_case_rows,
    generate_text,
    reference_jaccard_clusters,
)
from tripmill.llm import jaccard_join
from tripmill.llm.components import connected_components
from tripmill.llm.jaccard_join import _Similarity, near_duplicates
from tripmill.plans.lineage import workspace
from tripmill.sources.tables import create_local_dataframe


@pytest.mark.parametrize("shingle_words, threshold", [(4, "0.85"), (1, "0.5")])
def test_links_and_components_match_reference(
    spark, many_shards, monkeypatch, shingle_words, threshold
):
    monkeypatch.setattr("tripmill.llm.jaccard_join.BLOCK_DOCUMENTS", 16)
    texts = [
        mutate_text(generate_text("family", 150), seed, seed % 5) for seed in range(150)
    ]
    chain_words = generate_text("chain", 200).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 60, 6)]
    texts += [generate_text("on the threshold", n_words) for n_words in (19, 20, 23)]
    texts += [generate_text(seed, seed % 12 + 1, vocabulary=9) for seed in range(90)]
    texts += [
        "Two Words",
        "two\nwords ",
        "words two",
        "É",
        "é",
        "la " * 50,
        "la " * 4,
        "la la",
    ]
    random.Random(0).shuffle(texts)
    rows = [*enumerate(texts), *make_edge_case_rows()]
    result = near_duplicates(make_docs_df(spark, rows), shingle_words, float(threshold))
    assert_rows_equal(
        result, reference_jaccard_clusters(rows, shingle_words, threshold)
    )


@pytest.fixture
def tile_counts(monkeypatch) -> list[int]:
    """Record the number of tiles compared in each join pass, using blocks of about eight documents."""
    counts = []
    original_link_tiles = jaccard_join._link_tiles

    def link_tiles_spy(members, block_assignments, tiles, similarity):
        counts.append(tiles.count())
        return original_link_tiles(members, block_assignments, tiles, similarity)

    monkeypatch.setattr(jaccard_join, "BLOCK_DOCUMENTS", 8)
    monkeypatch.setattr(jaccard_join, "_link_tiles", link_tiles_spy)
    return counts


@pytest.mark.parametrize("count_links", [True, False])
def test_preserves_single_link_between_clusters(
    spark, many_shards, tile_counts, count_links
):
    def make_text(start: int, unique_suffix: object) -> str:
        return " ".join(
            [*(f"w{i}" for i in range(start, start + 100)), f"own{unique_suffix}"]
        )

    # Texts link if their offsets differ by at most 10. Offset 0 reaches 30 only via 10 and 20, and 41
    # is isolated. The clusters at 500 and 510 link directly; the one at 521 just misses the threshold.
    starts = [*[0, 30, 500, 510, 521] * 50, 10, 20, 41, -10, -20]
    random.Random(0).shuffle(starts)
    texts = [make_text(start, doc_id) for doc_id, start in enumerate(starts)]
    rows = [*enumerate(texts + texts[:9] * 2), *make_edge_case_rows()]
    result = near_duplicates(make_docs_df(spark, rows), 1, 0.8, count_links)
    expected = reference_jaccard_clusters(rows, 1, "0.8")
    assert_rows_equal(
        result, expected if count_links else [(*row[:3], row[4]) for row in expected]
    )
    assert len(tile_counts) == (1 if count_links else 2)


def test_dense_cluster_components_need_at_most_one_tile_per_block(spark, tile_counts):
    rows = [
        (doc_id, f"{generate_text('crowd', 100)} own{doc_id}") for doc_id in range(800)
    ]
    result = near_duplicates(make_docs_df(spark, rows), count_links=False)
    assert_rows_equal(result, [(doc_id, 97, 0, 1) for doc_id in range(800)])
    assert sum(tile_counts) <= 800 // 8


def test_counts_dense_cluster_links_without_tiles_when_some_docs_lack_lead_shingle(
    spark, tile_counts
):
    def make_text(doc_id: int) -> str:
        return " ".join(
            f"own{doc_id}" if i == doc_id % 5 else f"w{i}" for i in range(100)
        )

    result = near_duplicates(
        make_docs_df(spark, [(doc_id, make_text(doc_id)) for doc_id in range(800)]), 1
    )
    assert_rows_equal(result, [(doc_id, 100, 0, 799, 1) for doc_id in range(800)])
    assert tile_counts == [0]


@pytest.mark.parametrize("threshold", ["1/5", "1/2", "3/5", "3/4", "1"])
def test_all_pairs_near_cluster_centre_meet_threshold(threshold):
    def serialize_tokens(tokens) -> bytes:
        return np.array(list(tokens), np.uint64).tobytes()

    token_sets = [
        set(tokens) for size in range(1, 11) for tokens in combinations(range(10), size)
    ]
    table = pa.Table.from_pylist(
        [
            {
                "node": node,
                "n_shingles": len(tokens),
                "tokens": serialize_tokens(tokens),
                "chief": 0,
            }
            for node, tokens in enumerate(token_sets)
        ]
    )
    similarity = _Similarity(1, Fraction(threshold))
    nodes = similarity.near(table, pa.table({"centre": [serialize_tokens(range(6))]}))[
        "node"
    ].to_pylist()
    near_sets = [token_sets[node] for node in nodes]
    assert set(range(6)) in near_sets
    assert all(
        len(a & b) >= similarity.threshold * len(a | b)
        for a, b in combinations(near_sets, 2)
    )


def test_blocks_sharing_a_shingle_are_candidates_unless_in_same_cluster(
    spark, many_shards
):
    cluster_by_block = {1: None, 2: 70, 3: 70, 4: 60, 5: None}
    postings = [
        (0, block, cluster_id, 1) for block, cluster_id in cluster_by_block.items()
    ] + [(9, 6, 50, 1)]
    schema = "token long, block long, family long, matches int"
    with workspace(spark) as scratch:
        pairs = jaccard_join._find_candidate_block_pairs(
            create_local_dataframe(spark, postings, schema), scratch
        ).collect()
    unclustered_pairs = [
        [1, 1],
        [1, 2],
        [1, 3],
        [1, 4],
        [1, 5],
        [2, 5],
        [3, 5],
        [4, 5],
        [5, 5],
    ]
    assert sorted(map(sorted, pairs)) == sorted([*unclustered_pairs, [2, 4], [3, 4]])


@pytest.mark.parametrize("count_links", [True, False])
def test_empty_input_returns_no_rows(spark, count_links):
    assert (
        near_duplicates(make_docs_df(spark, []), count_links=count_links).collect()
        == []
    )


def test_prefix_extends_only_while_next_shingles_are_rare():
    similarity = _Similarity(5, Fraction(4, 5))
    assert similarity.cheapest_prefix(np.ones(100)) == (8, 28)
    assert similarity.cheapest_prefix(np.repeat([1.0, 1e6], [23, 77])) == (3, 23)
    assert similarity.cheapest_prefix(np.ones(1)) == (1, 1)


def test_finds_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(100, 400)), (7, 7)]
    with workspace(spark) as scratch:
        result = connected_components(
            create_local_dataframe(spark, edges, "node long, other long"), scratch
        )
        expected = {
            **dict.fromkeys(chain, 0),
            **dict.fromkeys([999, *range(100, 400)], 100),
        }
        assert_rows_equal(result, expected.items())
