"""Corpus-wide word and n-gram lookups that shuffle only a few bytes per key.

One row per shingle would shuffle many times the size of the text. Instead, documents are
hash-partitioned into shards of a few megabytes. Each shard sends its distinct keys once, packed
into one row per bucket of the key space. Each bucket groups the keys from all shards and returns
only the responses, in request order, so positions and document ids need not be shuffled.

Even a frequent key reaches its bucket at most once per shard, so there are no hot keys. Shard and
bucket assignment depends only on the data, so task retries produce the same packets.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial, reduce
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from tripmill.llm.arrays import changes
from tripmill.llm.corpus import select_id_and_text
from tripmill.llm.texts import Texts

SHARD_BYTES = 8 << 20
BUCKET_KEYS = 2 << 20

# More buckets mean fewer keys per packet, so from this corpus size up, shard and bucket sizes scale
# with its square root. The scale factor is capped where a Python worker needs about 2 GB.
SCALING_THRESHOLD_BYTES = 400 << 30
MAX_SCALE_FACTOR = 8

_ROW_BYTES = 32
_GROUPS_PER_TASK = 16
_MIN_SHARE = 32


@dataclass(frozen=True)
class ShardRequests:
    """A shard's lookup requests: distinct 64-bit `keys` in ascending order, each with a value.

    A key's high bits select the bucket, and its label identifies it within that bucket. The label
    defaults to the key's low 32 bits, so occasional hash collisions are expected. If collisions
    affect correctness, pass a second 64-bit hash as `labels`.
    """

    keys: np.ndarray
    values: np.ndarray
    labels: np.ndarray | None = None


@dataclass(frozen=True)
class KeyGroups:
    """Start offsets and sizes of the per-key groups in a bucket's sorted requests."""

    firsts: np.ndarray
    sizes: np.ndarray

    def total(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce `values` by key with `ufunc`, repeating each result for every request in its group."""
        return np.repeat(ufunc.reduceat(values, self.firsts), self.sizes)


@dataclass(frozen=True)
class ExchangeSpec:
    """The request and response dtypes, and the function that computes a bucket's responses."""

    value_type: type
    answer_type: type
    answer: Callable[[np.ndarray, KeyGroups], np.ndarray]


@dataclass(frozen=True)
class Shards:
    """Documents partitioned into shards, with the responses from previous exchanges.

    Per-shard functions receive a table of `shard`, `doc_id` and `text` in corpus order, followed
    by one response array per exchange, aligned with the keys that the shard requested. The text is
    shuffled once per action, regardless of how many passes read it.
    """

    rows: DataFrame
    tasks: int
    n_bytes: int
    replies: tuple[tuple[ExchangeSpec, DataFrame], ...] = ()

    @classmethod
    def of(cls, docs: DataFrame) -> "Shards":
        docs = select_id_and_text(docs)
        n_bytes = docs.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 0
        n_shards, n_tasks = _plan_partitioning(
            docs.sparkSession, n_bytes, SHARD_BYTES * _compute_scale_factor(n_bytes)
        )
        sharded_df = docs.withColumn(
            "shard", pmod(xxhash64("doc_id"), n_shards).cast("int")
        )
        return cls(sharded_df.repartitionById(n_tasks, "shard"), n_tasks, n_bytes)

    def ask(
        self, questions: Callable[..., ShardRequests], poll: ExchangeSpec, n_keys: int
    ) -> "Shards":
        """Add a corpus-wide request/response exchange.

        `questions` builds each shard's requests, and `n_keys` estimates the total across shards.
        """
        keys_per_bucket = BUCKET_KEYS * _compute_scale_factor(self.n_bytes)
        buckets, n_tasks = _plan_partitioning(
            self.rows.sparkSession, n_keys, keys_per_bucket
        )
        requests_df = self.apply(
            partial(_serialize_requests, questions, poll, buckets),
            "shard int, bucket int, labels binary, values binary",
        )
        responses_df = (
            requests_df.repartitionById(n_tasks, "bucket")
            .groupBy("bucket")
            .applyInArrow(
                lambda requests: _compute_responses(poll, requests),
                "shard int, bucket int, answers binary",
            )
            .withColumn("poll", lit(len(self.replies)))
        )
        return replace(self, replies=(*self.replies, (poll, self.deal(responses_df))))

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition `df` by `shard` so it is co-partitioned with the documents."""
        return df.repartitionById(self.tasks, "shard")

    def apply(self, func: Callable[..., pa.Table], schema: str) -> DataFrame:
        """Apply `func` to each shard's documents and responses."""
        if not self.replies:
            grouped = self.rows.groupBy("shard")
            return grouped.applyInArrow(
                lambda docs: func(_sort_documents(docs)), schema
            )
        dtypes = [poll.answer_type for poll, _ in self.replies]
        responses_df = reduce(DataFrame.unionByName, [df for _, df in self.replies])
        return self.meet(
            responses_df,
            lambda docs, responses: func(
                docs, *_deserialize_responses(responses, dtypes)
            ),
            schema,
        )

    def meet(
        self,
        other_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the documents with `other_df` by `shard` and apply `func` to each pair."""
        cogrouped = self.rows.groupBy("shard").cogroup(
            self.deal(other_df).groupBy("shard")
        )
        return cogrouped.applyInArrow(
            lambda docs, other: func(_sort_documents(docs), other), schema
        )


def _compute_scale_factor(n_bytes: int) -> int:
    return min(isqrt(n_bytes // SCALING_THRESHOLD_BYTES) + 1, MAX_SCALE_FACTOR)


def _plan_partitioning(
    spark: SparkSession, total_size: int, group_size: int
) -> tuple[int, int]:
    """Return (group count, task count) for `total_size`, with groups split evenly across tasks."""
    min_groups = max(-(-total_size // group_size), 1)
    max_useful_tasks = total_size * _MIN_SHARE // group_size + 1
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = max(
        min(shuffle_partitions, max_useful_tasks), min_groups // _GROUPS_PER_TASK
    )
    return -(-min_groups // n_tasks) * n_tasks, n_tasks


def _sort_documents(docs: pa.Table) -> pa.Table:
    return docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return Texts(values.view(np.uint8), offsets * values.itemsize).to_arrow()


def _serialize_requests(
    questions: Callable[..., ShardRequests],
    poll: ExchangeSpec,
    buckets: int,
    docs: pa.Table,
    *answers: np.ndarray,
) -> pa.Table:
    requests = questions(docs, *answers)
    labels = (
        requests.keys.astype(np.uint32) if requests.labels is None else requests.labels
    )
    bucket_ids = ((requests.keys >> 32) * buckets >> 32).astype(np.int32)
    offsets = np.append(np.flatnonzero(changes(bucket_ids)), len(bucket_ids))
    return pa.table(
        {
            "shard": pa.repeat(docs["shard"][0], len(offsets) - 1),
            "bucket": bucket_ids[offsets[:-1]],
            "labels": _to_binary_array(labels, offsets),
            "values": _to_binary_array(
                requests.values.astype(poll.value_type), offsets
            ),
        }
    )


def _compute_responses(poll: ExchangeSpec, requests: pa.Table) -> pa.Table:
    values = Texts.of(requests["values"]).data.view(poll.value_type)
    packed_labels = Texts.of(requests["labels"])
    label_width = len(packed_labels.data) // len(values)
    labels = packed_labels.data.view(f"<u{label_width}")
    order = np.argsort(labels)
    group_starts = np.flatnonzero(changes(labels[order]))
    responses = np.empty(len(order), poll.answer_type)
    responses[order] = poll.answer(
        values[order], KeyGroups(group_starts, np.diff(group_starts, append=len(order)))
    )
    packed_responses = _to_binary_array(responses, packed_labels.offsets // label_width)
    return requests.select(["shard", "bucket"]).append_column(
        "answers", packed_responses
    )


def _deserialize_responses(responses: pa.Table, dtypes: list[type]) -> list[np.ndarray]:
    responses = responses.sort_by("bucket")
    return [
        Texts.of(
            responses["answers"].filter(pc.equal(responses["poll"], exchange_id))
        ).data.view(dtype)
        for exchange_id, dtype in enumerate(dtypes)
    ]
