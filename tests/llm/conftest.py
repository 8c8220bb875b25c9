"""Fixtures that shard small test corpora the same way as large ones."""

import pytest


@pytest.fixture
def many_shards(as_if_huge, configure, monkeypatch: pytest.MonkeyPatch) -> None:
    """Force multiple shards, buckets and Arrow batches per task, with broadcast joins disabled."""
    configure("spark.sql.shuffle.partitions", 3)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 97)
    monkeypatch.setattr("tripmill.llm.shards.SHARD_BYTES", 20_000)
    monkeypatch.setattr("tripmill.llm.shards.BUCKET_KEYS", 3_000)
