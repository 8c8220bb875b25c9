"""Mix sources to target weights by upsampling or downsampling their documents.

Word counts are summed per source, a budget is allocated across the sources by weight, and each
source's sampling rate is its target divided by its size. A document is emitted floor(rate) times,
plus once more if a hash of its id falls below the rate's fractional part. Texts are never shuffled
by source and the source table is never collected, so heavy skew and millions of sources are both
supported.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tripmill.llm.corpus import drop_null_ids, text_or_empty
from tripmill.llm.texts import Texts, iter_chunks
from tripmill.plans.joins import join_group_aggregates
from tripmill.plans.lineage import materialize, store
from tripmill.plans.ordering import with_exclusive_running_sum

_SOURCE_COLUMN = "_mix_source"
_RATE_COLUMN = "_mix_rate"
_DOC_COUNT_COLUMN = "_mix_documents"


@dataclass(frozen=True)
class Recipe:
    """Configuration for a data mix.

    `weights` maps source names, or None, to weights; unlisted sources are excluded. A sequence is
    instead assigned round-robin to the sources in code point order, null last. The target size is
    `budget` times the corpus word count. Each source's sampling rate is capped at `max_epochs`, and
    any shortfall is redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not self.weights or min(*weights, self.budget, self.max_epochs) < 0:
            raise ValueError(
                "a recipe needs weights, and none of its numbers may be negative"
            )


def plan_mix(docs: DataFrame, recipe: Recipe) -> DataFrame:
    """Compute each document's copy count, given a table with `doc_id`, `text` and `source`.

    Returns, for each input row, `doc_id`, `size` (in whitespace-separated words), its source's
    `source_size` and `target`, `taken` (the words it contributes), `copies` and `source`.

    A null text has size 0, null is treated as a separate source, and a source with no words is not
    sampled. Rows with the same `doc_id` are all counted and share one random draw. Rows with a null
    id are dropped, other columns are ignored, and an empty table returns no rows. The result is
    deterministic.
    """
    sizes = materialize(_compute_document_sizes(docs))
    sizes_with_rates = _with_rates(sizes, _compute_sampling_rates(sizes, recipe))
    copies = _sample_copy_count(recipe)
    return sizes_with_rates.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * copies).alias("taken"),
        copies.alias("copies"),
        "source",
    )


def mix_sources(docs: DataFrame, recipe: Recipe) -> DataFrame:
    """Repeat each row of `docs` by its copy count from `plan_mix`, preserving all columns."""
    rates = _compute_sampling_rates(_compute_document_sizes(docs), recipe).select(
        _SOURCE_COLUMN, _RATE_COLUMN, _DOC_COUNT_COLUMN
    )
    packed_docs = drop_null_ids(docs).select(
        "doc_id", "source", struct("*").alias("row")
    )
    exploded_copies = explode(
        array_repeat(lit(True), _sample_copy_count(recipe).cast("int"))
    )
    return (
        _with_rates(packed_docs, rates).select("row", exploded_copies).select("row.*")
    )


def _source_key() -> Column:
    """Encode the source as a non-null join key that sorts the null source last."""
    return coalesce(concat(lit("+"), col("source").cast("string")), lit("-"))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in iter_chunks(batches, "text"):
        counts = pa.array(Texts.of(docs["text"]).words().counts)
        yield docs.drop_columns("text").append_column("size", counts)


def _compute_document_sizes(docs: DataFrame) -> DataFrame:
    columns = col("doc_id").cast("long"), col("source").cast("string")
    texts = drop_null_ids(docs).select(*columns, text_or_empty().alias("text"))
    return texts.mapInArrow(_count_words, "doc_id long, source string, size long")


def _with_weights(sources: DataFrame, recipe: Recipe) -> DataFrame:
    if isinstance(recipe.weights, Mapping):
        weight = when(lit(False), 0.0)
        for name, value in recipe.weights.items():
            weight = weight.when(col("source").eqNullSafe(name), float(value))
        return sources.withColumn("weight", weight.otherwise(0.0))
    weight_array = lit([float(value) for value in recipe.weights])
    with_constants = sources.withColumns({"everything": lit(0), "one": lit(1)})
    indexed_sources = with_exclusive_running_sum(
        with_constants, ["everything"], [_SOURCE_COLUMN], "one", "place"
    )
    return indexed_sources.withColumn(
        "weight", weight_array[col("place") % len(recipe.weights)]
    )


def _compute_sampling_rates(sizes: DataFrame, recipe: Recipe) -> DataFrame:
    """Compute each source's size, target word count and sampling rate."""
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias(_DOC_COUNT_COLUMN)
    )
    size = col("source_size")
    weight = col("weight")
    weighted = _with_weights(totals.withColumn(_SOURCE_COLUMN, _source_key()), recipe)
    sources = store(weighted, words=F.sum(size))
    capacity = size * float(recipe.max_epochs)
    words_per_weight = _solve_water_filling(
        sources.rows, capacity, recipe.budget * (sources.measures["words"] or 0)
    )
    target = least(capacity, weight * words_per_weight)
    rate = coalesce(try_divide(target, size), lit(0.0))
    return sources.rows.select(
        _SOURCE_COLUMN,
        _DOC_COUNT_COLUMN,
        size,
        target.alias("target"),
        rate.alias(_RATE_COLUMN),
    )


def _solve_water_filling(sources: DataFrame, capacity: Column, budget: float) -> float:
    """Find the words per unit of weight that meet the budget, subject to each source's capacity.

    Each iteration redistributes the budget that capped sources cannot supply. This is Newton's
    method on a concave, piecewise linear function, so it converges exactly in a few iterations.
    """
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = capacity <= col("weight") * words_per_weight
        n_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, capacity).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = (budget - capped_words) / uncapped_weight
        prev_n_capped = n_capped


def _with_rates(df: DataFrame, rates: DataFrame) -> DataFrame:
    keyed = df.withColumn(_SOURCE_COLUMN, _source_key())
    return join_group_aggregates(
        keyed, rates, [_SOURCE_COLUMN], group_rows=_DOC_COUNT_COLUMN
    )


def _sample_copy_count(recipe: Recipe) -> Column:
    id_hash = xxhash64(lit("mix"), lit(recipe.seed), col("doc_id").cast("long"))
    uniform_draw = shiftrightunsigned(id_hash, 11) / float(1 << 53)
    base_copies = floor(_RATE_COLUMN)
    return base_copies + (uniform_draw < col(_RATE_COLUMN) - base_copies).cast("long")
