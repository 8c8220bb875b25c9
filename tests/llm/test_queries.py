"""Tests for the built-in corpus queries and the pipeline, on sample and synthetic data."""

import zlib
from hashlib import sha256

import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from tests.builders import write_parquet_file
from tests.comparison import assert_rows_equal, load_into_duckdb
from tests.llm.corpora import (
    mutate_text,
    make_docs_df,
    make_edge_case_rows,
    generate_text,
    reference_repeated_bytes,
    read_sample_rows,
)
from tripmill.llm import __main__ as command_line
from tripmill.llm import queries
from tripmill.plans.lineage import materialize
from tripmill.sources.tables import table_path

WITH_SQL = [
    "ngram_jaccard_join",
    "benchmark_decontamination",
    "line_dedup",
    "substring_dedup",
]


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(spark, tiny_dir, name):
    with load_into_duckdb(tiny_dir) as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(table_path(tiny_dir, table)).create_view(table)
        expected = connection.sql(getattr(queries, f"{name.upper()}_SQL"))
        actual_df = getattr(queries, name)(spark, tiny_dir)
        assert actual_df.columns == expected.columns
        assert_rows_equal(actual_df, expected.fetchall())


def test_suffix_array_dedup_matches_brute_force_reference(spark, tiny_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in reference_repeated_bytes(
            read_sample_rows(tiny_dir), 400
        )
    ]
    assert_rows_equal(queries.suffix_array_dedup(spark, tiny_dir), expected)


def test_toxicity_model_meets_recall_thresholds_on_held_out_documents(
    spark, sample_dir
):
    labels = {
        doc_id: toxic for doc_id, _, toxic in read_sample_rows(sample_dir, "labels")
    }
    predictions = queries.toxicity_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    for label, min_recall in ((0, 0.95), (1, 0.8)):
        held_out = [
            row
            for row in predictions
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert (
            sum(row.predicted == label for row in held_out)
            >= min_recall * len(held_out)
            > 0
        )


def test_cli_passes_options_to_operators(spark, tmp_path):
    rows = [(1, "own\nshared", "a"), (2, "shared", "b")]
    make_docs_df(spark, rows, ", source string").write.parquet(f"{tmp_path}/docs")

    def run_and_read_texts(command: str, *options: str):
        path_args = ["--input", f"{tmp_path}/docs", "--output", f"{tmp_path}/{command}"]
        command_line.run(
            spark, **command_line.parse_arguments([command, *options, *path_args])
        )
        return spark.read.parquet(path_args[-1]).select("text")

    deduped_df = run_and_read_texts(
        "lines", "--min-documents", "2", "--min-length", "3"
    )
    assert_rows_equal(deduped_df, [("own",), ("shared",)])
    assert_rows_equal(run_and_read_texts("mix", '{"b": 1}'), [("shared",)] * 3)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    texts = {
        n: generate_text(n, 80) + " grumph ka snörk" * (n < 20) for n in range(200)
    }
    texts |= {
        200: texts[30],
        201: mutate_text(texts[31], 0, 1),
        202: f"so {generate_text('item', 12)}",
    }
    texts |= {203: generate_text(0, 80)}
    rows = [
        (*row, "ab"[i % 2] if i % 5 else None) for i, row in enumerate(texts.items())
    ]
    docs_df = make_docs_df(
        spark,
        rows + [(*row, "odd") for row in make_edge_case_rows()],
        ", source string",
    )
    for name, schema, table_rows in [
        ("labels", "doc_id long, toxic int", [(n, int(n < 20)) for n in range(200)]),
        ("benchmark", "item_id long, text string", [(0, generate_text("item", 20))]),
    ]:
        write_parquet_file(
            tmp_path / f"{name}.parquet", table_rows, StructType.fromDDL(schema)
        )
    docs_df.write.parquet(table_path(str(tmp_path), "documents"))

    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))
    *doc_dfs, packed_df = results
    assert all(df.columns == docs_df.columns for df in doc_dfs)
    input_ids, non_toxic_ids, deduped_ids, decontaminated_ids, mixed_ids = (
        [row.doc_id for row in df.select("doc_id").collect()] for df in doc_dfs
    )
    assert set(input_ids) - set(non_toxic_ids) == {None, *range(20)}
    assert sorted(deduped_ids) == sorted(set(non_toxic_ids) - {200, 201})
    assert sorted(decontaminated_ids) == sorted(set(deduped_ids) - {202})
    assert set(mixed_ids) <= set(decontaminated_ids) and len(decontaminated_ids) < len(
        mixed_ids
    ) <= 2 * len(decontaminated_ids)
    segments = packed_df.selectExpr(
        "inline(arrays_zip(doc_ids, doc_offsets))"
    ).collect()
    assert sorted(doc_id for doc_id, offset in segments if offset == 0) == sorted(
        mixed_ids
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    schema = StructType.fromDDL(
        "doc_id long, item_id long, text string, source string, toxic int"
    )
    for name in ("documents", "labels", "benchmark"):
        write_parquet_file(tmp_path / f"{name}.parquet", [], schema)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
