"""Queries that run the corpus operators on a data directory. Each covers every document.

The directory contains the Parquet tables `documents`, `labels` and `benchmark`. The operators
return full text, but these queries report SHA-256 digests so results are cheap to store and
compare. Each `NAME_SQL` constant is the DuckDB reference query that tests compare `name` against.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    regexp_replace,
    sha2,
    size,
    to_json,
    trim,
)

from tripmill.llm.decontamination import find_contamination
from tripmill.llm.jaccard_join import near_duplicates
from tripmill.llm.line_dedup import drop_common_lines
from tripmill.llm.mixing import Recipe, plan_mix
from tripmill.llm.packing import pack_documents, write_sequences
from tripmill.llm.substring_dedup import remove_repeated_passages
from tripmill.llm.suffix_dedup import remove_repeated_bytes
from tripmill.llm.toxicity import ToxicityModel, fit_from_labels, score_toxicity
from tripmill.sources.storage import create_temp_folder
from tripmill.sources.tables import table_path

STANDARD_MIX = Recipe(weights=(3, 1, 2), budget=1.5, max_epochs=2)
TOXIC_FROM = 0.5


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory, inferring the schema from its files."""
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def fit_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Fit a toxicity model on the `docs` labeled in `data_dir`, excluding the holdout set."""
    return fit_from_labels(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte substrings that occur more than once and summarize each document."""
    return remove_repeated_bytes(
        read_corpus_table(spark, data_dir), min_length=400
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


NGRAM_JACCARD_JOIN_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(w) - 2, 2)), lambda i: array_to_string(w[i:i + 3], ' '))) AS shingle
    FROM words WHERE len(w) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
overlap AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL),
links AS (
    SELECT one, other FROM overlap JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n + b.n - common)),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
SELECT doc_id, n AS n_shingles,
    (SELECT min(reached) FROM reach WHERE reach.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes"""


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity over four-word shingles."""
    docs = read_corpus_table(spark, data_dir)
    return near_duplicates(docs, shingle_words=4, threshold=0.85).drop("n_rows")


BENCHMARK_DECONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark),
words AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM texts),
widths AS (SELECT DISTINCT least(len(w), 10) AS n FROM words WHERE doc_id IS NULL AND len(w) > 0),
runs AS (
    SELECT doc_id, item_id, n, unnest(range(1, len(w) - n + 2)) AS first, unnest(list_transform(
        range(1, len(w) - n + 2), lambda i: array_to_string(w[i:i + n - 1], ' '))) AS run
    FROM words JOIN widths ON doc_id IS NOT NULL OR n = least(len(w), 10)),
hits AS (
    SELECT d.doc_id, b.item_id, unnest(range(d.first, d.first + d.n)) AS word
    FROM runs d JOIN runs b USING (run) WHERE d.doc_id IS NOT NULL AND b.doc_id IS NULL),
found AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM words LEFT JOIN found USING (doc_id) WHERE doc_id IS NOT NULL"""


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark and the items it matches."""
    docs, benchmark_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark_df, window=10).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


LINE_DEDUP_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
common AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id <> keeper) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place)
        FILTER (doc_id = coalesce(keeper, doc_id)), '')) AS kept_sha256
FROM keyed LEFT JOIN common USING (key) GROUP BY doc_id"""


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents and summarize each document."""
    docs = read_corpus_table(spark, data_dir)
    return drop_common_lines(docs, min_documents=5, min_length=40).select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


SUBSTRING_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS w FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(w) - 18)) AS first, unnest(list_transform(
        range(1, len(w) - 18), lambda i: array_to_string(w[i:i + 19], ' '))) AS passage
    FROM split),
repeats AS (
    SELECT doc_id, first FROM windows
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, first) > 1),
removed AS (SELECT doc_id, unnest(range(first, first + 20)) AS place FROM repeats),
words AS (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM split),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, len(w) - coalesce(n, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)"""


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages, keeping the first occurrence, and summarize each document."""
    normalized_text = trim(regexp_replace("text", r"\s(?:\s+|(?<! ))", " "))
    return remove_repeated_passages(
        read_corpus_table(spark, data_dir), window=20
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, toxic spans and holdout flag."""
    docs = read_corpus_table(spark, data_dir)
    return score_toxicity(docs, fit_toxicity_model(spark, docs, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        "toxic_words",
        to_json("spans").alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that `STANDARD_MIX` samples from each document."""
    return plan_mix(read_corpus_table(spark, data_dir), STANDARD_MIX)


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token training sequences, write them and read them back."""
    sequences_df = pack_documents(read_corpus_table(spark, data_dir), length=2048)
    return write_sequences(
        sequences_df, f"{create_temp_folder(spark, 'packed')}/sequences"
    )
