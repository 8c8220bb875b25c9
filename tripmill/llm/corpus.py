"""Helpers for preparing input documents and joining operator results back to them."""

from collections.abc import Callable, Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, lit, row_number, struct, to_json

from tripmill.plans.joins import fits_broadcast
from tripmill.plans.lineage import materialize


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null `doc_id`, keeping all columns."""
    return docs.filter(col("doc_id").isNotNull())


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, dropping null IDs and treating null text as empty."""
    return drop_null_ids(docs).select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    )


def join_by_document(
    docs: DataFrame,
    attributes: DataFrame,
    how: str,
    join_keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Join documents to a narrow table of attributes, which is materialized once.

    If the table is small enough, it is broadcast to avoid shuffling the text. Otherwise a shuffle
    hash join shuffles the documents once, on an unskewed join key, without sorting them.
    """
    attributes = materialize(attributes)
    strategy = "broadcast" if fits_broadcast(attributes) else "shuffle_hash"
    return docs.join(attributes.hint(strategy), list(join_keys), how)


def drop_documents(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Drop rows whose `doc_id` is null or in `excluded_ids`, leaving other rows unchanged."""
    rows = drop_null_ids(docs).select("doc_id", struct("*").alias("row"))
    return join_by_document(rows, excluded_ids.select("doc_id"), "left_anti").select(
        "row.*"
    )


def deduplicate_by_id(docs: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    """Keep one row for each `doc_id` in `duplicate_ids`, choosing the text that sorts first.

    Only rows with those IDs are shuffled.
    """
    if duplicate_ids.isEmpty():
        return docs
    rows = docs.select(
        "doc_id", text_or_empty().alias("text"), struct("*").alias("row")
    )
    row_num = row_number().over(
        Window.partitionBy("doc_id").orderBy("text", to_json("row"))
    )
    ranked_df = join_by_document(
        rows, duplicate_ids.select("doc_id"), "left_semi"
    ).withColumn("at", row_num)
    return drop_documents(docs, duplicate_ids).union(
        ranked_df.filter(col("at") == 1).select("row.*")
    )


def share[T](spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast a bounded-size value with its classes and return a loader to call in tasks."""
    pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: cloudpickle.loads(pickled.value)
