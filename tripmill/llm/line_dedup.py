"""Remove boilerplate by deduplicating lines shared by many documents. Runs entirely in the JVM.

Only line hashes and positions are shuffled. In the final step, each text is joined to its dropped
line positions and reassembled in place.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from tripmill.llm.corpus import select_id_and_text, join_by_document
from tripmill.llm.texts import WHITESPACE
from tripmill.plans.joins import join_group_aggregates
from tripmill.plans.lineage import workspace

_LINE_HASH_COLUMNS = ["line_high", "line_low"]
_DOCUMENT_KEYS = ["doc_id", "text_hash"]


def drop_common_lines(
    docs: DataFrame, min_documents: int = 5, min_length: int = 40
) -> DataFrame:
    """Drop lines that occur in at least `min_documents` documents from all but one of them.

    Texts are split on line feeds. Lines are compared by a 128-bit hash after trimming ASCII
    whitespace and lowercasing A to Z. Lines shorter than `min_length` characters after trimming are
    always kept. The document with the largest `doc_id` containing a line keeps all its occurrences.

    Returns, for each input row, `doc_id`, the remaining `text`, the original `n_lines` and
    `n_dropped`. A null or empty text is one empty line. Rows with the same `doc_id` count as one
    document, and each gets its own result. Rows with a null id are dropped, other columns are
    ignored, and an empty table returns no rows.
    """
    docs = select_id_and_text(docs).withColumn("text_hash", xxhash64("text"))
    with workspace(docs.sparkSession) as ws:
        lines = ws.materialize(_hash_lines(docs, min_length))
        common_lines = (
            lines.groupBy(*_LINE_HASH_COLUMNS)
            .agg(
                count_distinct("doc_id").alias("documents"),
                F.max("doc_id").alias("keeper"),
                count("*").alias("occurrences"),
            )
            .filter(col("documents") >= min_documents)
        )
        dropped_positions = (
            join_group_aggregates(
                lines, common_lines, _LINE_HASH_COLUMNS, group_rows="occurrences"
            )
            .filter(col("doc_id") != col("keeper"))
            .groupBy(*_DOCUMENT_KEYS)
            .agg(collect_set("position").alias("dropped"))
        )
        return _reassemble(
            join_by_document(docs, dropped_positions, "left", _DOCUMENT_KEYS)
        )


def _ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only.

    `lower` is much faster than `translate`, but would also change non-ASCII letters.
    """
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    return (
        docs.select(
            *_DOCUMENT_KEYS, posexplode(split("text", "\n")).alias("position", "line")
        )
        .withColumn("line", btrim("line", lit(WHITESPACE.decode())))
        .filter(length("line") >= min_length)
        .withColumn("line", _ascii_lower(col("line")))
        .withColumns({name: xxhash64(lit(name), "line") for name in _LINE_HASH_COLUMNS})
        .drop("line")
    )


def _reassemble(docs: DataFrame) -> DataFrame:
    lines = col("lines")
    dropped_positions = col("dropped")
    retained_positions = array_except(
        sequence(lit(0), size(lines) - 1), dropped_positions
    )
    filtered_text = array_join(
        transform(retained_positions, lambda position: lines[position]), "\n"
    )
    return docs.withColumn("lines", split("text", "\n")).select(
        "doc_id",
        when(dropped_positions.isNull(), col("text"))
        .otherwise(filtered_text)
        .alias("text"),
        size(lines).cast("long").alias("n_lines"),
        coalesce(array_size(dropped_positions), lit(0)).cast("long").alias("n_dropped"),
    )
