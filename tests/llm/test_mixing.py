"""Tests for source mixing against hand-computed targets."""

from collections import Counter

import pytest

from tests.llm.corpora import make_docs_df, make_edge_case_rows, split_words
from tripmill.llm.mixing import Recipe, mix_sources, plan_mix

RECIPE = Recipe((3, 1, 2), budget=1.5, max_epochs=2)
SOURCE_SIZES = {"B": 100, "a": 3000, "é": 1400, None: 5500}


@pytest.fixture
def docs(spark):
    sources = [
        source for source, size in SOURCE_SIZES.items() for _ in range(size // 2)
    ]
    rows = [(doc_id, "two\twords", source) for doc_id, source in enumerate(sources)]
    return make_docs_df(spark, [*rows, (-1, None, "a")], ", source string")


@pytest.mark.parametrize("plan", ["spark", "many_shards"])
def test_redistributes_excess_budget_from_capped_sources(docs, request, plan):
    request.getfixturevalue(plan)
    plan_rows = plan_mix(docs, RECIPE).collect()
    # Of the 15,000-word budget, B and é are capped at 200 and 2,800. The rest is split 1:3.
    targets = {"B": 200, "a": 3000, "é": 2800, None: 9000}
    assert {row.source: row.source_size for row in plan_rows} == SOURCE_SIZES
    assert {row.source: row.target for row in plan_rows} == pytest.approx(targets)
    for source, target in targets.items():
        source_rows = [row for row in plan_rows if row.source == source]
        assert sum(row.taken for row in source_rows) == pytest.approx(target, rel=0.03)
        assert all(
            abs(row.copies - target / SOURCE_SIZES[source]) < 1 for row in source_rows
        )

    mixed_df = mix_sources(docs.repartition(5), RECIPE)
    assert mixed_df.schema.simpleString() == docs.schema.simpleString()
    copy_counts = Counter(row.doc_id for row in mixed_df.select("doc_id").collect())
    assert copy_counts == Counter({row.doc_id: row.copies for row in plan_rows})


def test_named_weights_exclude_unlisted_sources_and_respect_max_epochs(docs):
    plan_df = plan_mix(docs, Recipe({"B": 1, None: 1}, budget=9, max_epochs=3))
    targets = dict(plan_df.select("source", "target").distinct().collect())
    assert targets == pytest.approx({"B": 300, "a": 0, "é": 0, None: 16500})


def test_handles_edge_case_rows(spark):
    rows = [(*row, "odd") for row in make_edge_case_rows()] + [(1, " ", "wordless")]
    plan_rows = plan_mix(make_docs_df(spark, rows, ", source string"), RECIPE).collect()
    sizes = [
        (doc_id, len(split_words(text or "")))
        for doc_id, text, _ in rows
        if doc_id is not None
    ]
    assert sorted((row.doc_id, row.size) for row in plan_rows) == sorted(sizes)
    copies = {(row.source, row.copies) for row in plan_rows}
    assert copies == {("odd", 1), ("odd", 2), ("wordless", 0)}


def test_handles_empty_input(spark):
    assert plan_mix(make_docs_df(spark, [], ", source string"), RECIPE).collect() == []


@pytest.mark.parametrize("weights", [(), (1, -1), {"a": -1}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        Recipe(weights)
