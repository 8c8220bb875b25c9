"""Derive weak word-level labels from document labels to train a span tagger.

A cue is a word or stem feature that is much more frequent in positive documents than in negative
ones. Many cues are spurious, such as rare words from one heavily duplicated document. To prune
them, each positive document distributes one unit of credit across its cues, weighted by the credit
they receive from other documents. After a few iterations, only cues that generalize across
documents remain.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, xxhash64

from tripmill.llm.arrays import changes, find_sorted, lengths_to_group_ids
from tripmill.llm.corpus import select_id_and_text, share
from tripmill.llm.crf import tags_to_spans, tokenize_for_tagging, hash_word_features
from tripmill.llm.texts import SPANS_TYPE, iter_chunks
from tripmill.plans.lineage import Workspace

MIN_LIFT = 10
MAX_CANDIDATE_FEATURES = 100_000

_NUM_ITERATIONS = 4
_MIN_CREDIT, _MIN_SHARE = 0.5, 0.001
_BACKGROUND_WEIGHT = 0.01
_COUNT_BATCH_SIZE = 2 << 20


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    """Hash-sample up to `max_per_class` documents per label, as distinct (`text`, `label`) rows.

    `labels` has `doc_id` and a `label` of 0 or 1. Null labels are ignored, and a document with
    conflicting labels is treated as positive.
    """
    doc_labels = labels.groupBy(col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(col("label").cast("int")).alias("label")
    )
    hash_order = [xxhash64("doc_id"), "doc_id"]
    negative_df, positive_df = (
        doc_labels.filter(col("label") == label)
        .orderBy(*hash_order)
        .limit(max_per_class)
        for label in (0, 1)
    )
    sample_df = select_id_and_text(docs).join(
        broadcast(negative_df.union(positive_df)), "doc_id"
    )
    return sample_df.select("text", "label").distinct()


def with_likely_spans(sample_df: DataFrame, ws: Workspace) -> DataFrame:
    """Add `spans` to (`text`, `label`) rows, marking words that best explain a positive label."""
    stored = ws.store(sample_df, positive=count_if(col("label") == 1))
    n_positive = stored.measures["positive"]
    candidates = _find_candidate_features(
        stored.rows, n_positive, stored.count - n_positive
    )
    cues = _prune_candidates(stored.rows.filter(col("label") == 1), *candidates)

    def tag_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches, "text"):
            words = tokenize_for_tagging(batch["text"])
            is_cue = np.isin(hash_word_features(words), cues).any(axis=0)
            in_positive_doc = batch["label"].to_numpy().repeat(words.counts) == 1
            yield batch.append_column(
                "spans", tags_to_spans(words, is_cue & in_positive_doc)
            )

    return stored.rows.mapInArrow(
        tag_spans, f"text string, label int, spans {SPANS_TYPE}"
    )


def _extract_distinct_word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and feature row for each distinct word in each text."""
    words = tokenize_for_tagging(texts)
    features = hash_word_features(words)
    doc_indices = lengths_to_group_ids(words.counts)
    first_indices = np.sort(
        np.unique(features[0] + doc_indices.astype(np.uint64), return_index=True)[1]
    )
    return doc_indices[first_indices], features.T[first_indices]


def _find_candidate_features(
    sample_df: DataFrame, n_positive: int, n_negative: int
) -> tuple[np.ndarray, ...]:
    """Return the sorted candidate cues and their counts in negative documents.

    Each distinct word counts once per document, and counts are smoothed by adding 0.5.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches, "text", size=_COUNT_BATCH_SIZE):
            doc_indices, features = _extract_distinct_word_features(batch["text"])
            for label in (0, 1):
                class_features = features[
                    batch["label"].to_numpy()[doc_indices] == label
                ].view(np.int64)
                cues, counts = np.unique(class_features, return_counts=True)
                columns = {
                    "cue": cues,
                    "positive": counts * label,
                    "negative": counts * (1 - label),
                }
                yield pa.record_batch(columns)

    positive = col("positive")
    negative = col("negative")
    candidates = (
        sample_df.mapInArrow(count_features, "cue long, positive long, negative long")
        .groupBy("cue")
        .agg(
            F.sum(positive).alias("positive"), (F.sum(negative) + 0.5).alias("negative")
        )
        .filter(
            (positive > 1) & (positive * n_negative >= MIN_LIFT * negative * n_positive)
        )
        .orderBy(positive.desc(), "cue")
        .limit(MAX_CANDIDATE_FEATURES)
        .toArrow()
    )
    cues = candidates["cue"].to_numpy().view(np.uint64)
    return np.sort(cues), candidates["negative"].to_numpy()[np.argsort(cues)]


def _find_candidate_occurrences(
    positive_df: DataFrame, candidates: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the text hash, word hash and cue index of each candidate match in positive texts."""
    get_candidates = share(positive_df.sparkSession, candidates)

    def match_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        candidate_hashes = get_candidates()
        for batch in iter_chunks(batches, "text"):
            doc_indices, features = _extract_distinct_word_features(batch["text"])
            match_indices, cue_indices = find_sorted(candidate_hashes, features.ravel())
            word_indices = match_indices // features.shape[1]
            text_hashes = batch["digest"].take(doc_indices[word_indices])
            word_hashes = features[word_indices, 0].view(np.int64)
            yield pa.record_batch(
                {"text": text_hashes, "word": word_hashes, "cue": cue_indices}
            )

    hashed_df = positive_df.withColumn("digest", xxhash64("text"))
    occurrences = hashed_df.mapInArrow(
        match_candidates, "text long, word long, cue long"
    ).toArrow()
    sorted_occurrences = occurrences.sort_by(
        [(name, "ascending") for name in occurrences.column_names]
    )
    return tuple(column.to_numpy() for column in sorted_occurrences.columns)


def _prune_candidates(
    positive_df: DataFrame, candidates: np.ndarray, negative_counts: np.ndarray
) -> np.ndarray:
    """Return the candidates that meet the credit threshold after iterative credit assignment.

    Scores are normalized per document, with each word contributing its highest-scoring cue. The
    square root keeps a frequent cue, such as a common insult, from dominating rarer ones.
    """
    text_hashes, word_hashes, cue_indices = _find_candidate_occurrences(
        positive_df, candidates
    )
    doc_indices = np.cumsum(changes(text_hashes))
    word_starts = np.flatnonzero(changes(text_hashes) | changes(word_hashes))
    _, doc_cue_ids = np.unique(
        doc_indices * len(candidates) + cue_indices, return_inverse=True
    )
    credit = np.ones(len(cue_indices))
    for _ in range(_NUM_ITERATIONS):
        leave_one_out_credit = (
            np.bincount(cue_indices, credit)[cue_indices]
            - np.bincount(doc_cue_ids, credit)[doc_cue_ids]
        )
        scores = np.sqrt(
            np.maximum(leave_one_out_credit, 0) / negative_counts[cue_indices]
        )
        doc_totals = np.bincount(
            doc_indices[word_starts], np.maximum.reduceat(scores, word_starts)
        )
        credit = scores / (doc_totals[doc_indices] + _BACKGROUND_WEIGHT)
    threshold = max(_MIN_CREDIT, _MIN_SHARE * doc_indices.max(initial=0))
    return candidates[np.bincount(cue_indices, credit, len(candidates)) >= threshold]
