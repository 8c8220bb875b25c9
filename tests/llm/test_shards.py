"""Tests for shard exchanges on synthetic text: correctness, balanced packets and task retries."""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

from tests.comparison import assert_rows_equal
from tests.llm.corpora import make_docs_df, generate_text, split_words
from tripmill.llm.shards import ExchangeSpec, ShardRequests, Shards
from tripmill.llm.texts import Texts, build_list_array


def test_word_counts_are_correct_after_task_retries(spark, many_shards):
    texts = [f"{generate_text(seed, 60)} {'hot ' * 30}" for seed in range(200)]
    shards = Shards.of(make_docs_df(spark, enumerate(texts)))
    n_shards = shards.rows.select("shard").distinct().count()

    def fail_first_attempt() -> None:
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("stands for a lost executor")

    def build_requests(docs):
        fail_first_attempt()
        return ShardRequests(
            *np.unique(Texts.of(docs["text"]).words().hashes(), return_counts=True)
        )

    def sum_counts(counts, groups):
        fail_first_attempt()
        if groups.sizes.max() > n_shards:
            raise ValueError("a key reached its bucket more than once per shard")
        return groups.total(np.add, counts)

    def build_doc_counts(docs, counts):
        fail_first_attempt()
        words = Texts.of(docs["text"]).words()
        word_counts = counts[np.unique(words.hashes(), return_inverse=True)[1]]
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "counts": build_list_array(words.offsets, word_counts),
            }
        )

    responses = shards.ask(
        build_requests, ExchangeSpec(np.int64, np.int64, sum_counts), 15_000
    )
    counts = Counter(word for text in texts for word in split_words(text))
    expected = [
        (doc_id, [counts[word] for word in split_words(text)])
        for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(
        responses.apply(build_doc_counts, "doc_id long, counts array<long>"), expected
    )
    assert n_shards > 3
