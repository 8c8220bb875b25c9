"""Document toxicity scoring and toxic span detection with a conditional random field.

Training uses a bounded sample. Scoring reads every word of every document in one pass with no
shuffle: forward-backward gives each word's marginal probability of being in a toxic span. The sum
of squared marginals is a soft count of high-confidence toxic words. Squaring suppresses low
probabilities that would accumulate in long texts. The count is calibrated into the document score.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, coalesce, col, desc, size, xxhash64

from tripmill.llm.arrays import lengths_to_group_ids, mix, concat_ranges
from tripmill.llm.corpus import select_id_and_text, share, text_or_empty
from tripmill.llm.crf import Tagger, tags_to_spans, tokenize_for_tagging, spans_to_tags
from tripmill.llm.texts import SPANS_TYPE, iter_chunks, build_list_array
from tripmill.llm.weak_labels import sample_labelled_documents, with_likely_spans
from tripmill.plans.lineage import workspace

SNIPPET_WORDS = 12

_BASE_IMPORTANCE = 0.02
_PRIOR_CALIBRATION = (7.0, 0.0, -4.0)


@dataclass(frozen=True)
class ToxicityModel:
    """A span tagger and the logistic weights that map its marginals to a document score."""

    tagger: Tagger
    calibration: tuple[float, ...] = _PRIOR_CALIBRATION


def fit_from_labels(
    docs: DataFrame,
    labels: DataFrame,
    per_class: int = 5_000,
    max_snippets: int = 15_000,
) -> ToxicityModel:
    """Train from document-level `labels` with columns `doc_id` and `toxic` (0 or 1).

    Up to `per_class` documents per label are sampled by a hash of the id. Word-level labels come
    from `tripmill.llm.weak_labels`. Null labels are ignored, and conflicting labels resolve to
    toxic. Unless both classes are present, the model flags nothing as toxic.
    """
    doc_labels = labels.select("doc_id", col("toxic").alias("label"))
    with workspace(docs.sparkSession) as ws:
        annotated = with_likely_spans(
            sample_labelled_documents(docs, doc_labels, per_class), ws
        )
        return _fit(ws.materialize(annotated), max_snippets, 2 * per_class)


def fit_from_spans(
    annotated: DataFrame, max_snippets: int = 15_000, max_documents: int = 10_000
) -> ToxicityModel:
    """Train from rows of `text` and toxic `spans`, given as half-open character ranges.

    The tagger is fitted on `max_snippets` snippets, then refitted with hard examples oversampled.
    The score is calibrated on `max_documents` rows.
    """
    spans = coalesce(col("spans").cast(SPANS_TYPE), array().cast(SPANS_TYPE)).alias(
        "spans"
    )
    label = (size(spans) > 0).cast("int").alias("label")
    training_data = annotated.select(text_or_empty().alias("text"), spans, label)
    return _fit(training_data, max_snippets, max_documents)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1, `n_words`, `toxic_words` and `spans` for each row.

    `toxic_words` is the soft count used to compute the score. `spans` are the half-open character
    ranges of consecutive words with a toxicity probability of at least 0.5. Scores depend only on
    the text, so duplicate rows get the same score, and a text with no words scores 0. Rows with a
    null id are dropped, other columns are ignored, and empty input returns no rows.
    """
    get_model = share(docs.sparkSession, model)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = get_model()
        for batch in iter_chunks(batches, "text"):
            words = tokenize_for_tagging(batch["text"])
            marginals = local_model.tagger.marginals(words)
            toxic_words = np.bincount(
                lengths_to_group_ids(words.counts), marginals**2, len(batch)
            ).astype(float)
            scores = _sigmoid(
                _build_calibration_features(toxic_words, words.counts)
                @ local_model.calibration
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": np.where(words.counts > 0, scores, 0.0),
                    "n_words": words.counts,
                    "toxic_words": toxic_words,
                    "spans": tags_to_spans(words, marginals >= 0.5),
                }
            )

    schema = f"doc_id long, score double, n_words long, toxic_words double, spans {SPANS_TYPE}"
    return select_id_and_text(docs).mapInArrow(score_batches, schema)


def _fit(annotated: DataFrame, max_snippets: int, max_documents: int) -> ToxicityModel:
    tagger = Tagger.untrained()
    for _ in range(2):
        tagger = _fit_tagger_on_sample(annotated, tagger, max_snippets)
    return ToxicityModel(tagger, _fit_calibration(annotated, tagger, max_documents))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _build_calibration_features(
    toxic_words: np.ndarray, n_words: np.ndarray
) -> np.ndarray:
    return np.column_stack(
        [np.log1p(toxic_words), np.log1p(n_words), np.ones(len(n_words))]
    )


def _fit_tagger_on_sample(
    annotated: DataFrame, tagger: Tagger, max_snippets: int
) -> Tagger:
    """Fit a tagger on a priority sample of snippets, weighted by inverse inclusion probability.

    A snippet has high importance if it contains a word labelled toxic or predicted so by `tagger`.
    """
    get_tagger = share(annotated.sparkSession, tagger)

    def generate_snippets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_tagger = get_tagger()
        for batch in iter_chunks(batches, "text"):
            yield _extract_snippets(batch, local_tagger)

    schema = "text string, tags array<boolean>, importance double, priority double"
    snippets = annotated.mapInArrow(generate_snippets, schema)
    sample = (
        snippets.orderBy(desc("priority"), "text").limit(max_snippets + 1).toArrow()
    )
    threshold = sample["priority"][-1].as_py() if len(sample) > max_snippets else 0.0
    sample = sample[:max_snippets]
    tags = sample["tags"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    weights = np.maximum(threshold / sample["importance"].to_numpy(), 1)
    return Tagger.fit(tokenize_for_tagging(sample["text"]), tags, weights)


def _extract_snippets(batch: pa.RecordBatch, tagger: Tagger) -> pa.RecordBatch:
    words = tokenize_for_tagging(batch["text"])
    tags = spans_to_tags(words, batch["spans"])
    snippet_counts = -(-words.counts // SNIPPET_WORDS)
    doc_indices = lengths_to_group_ids(snippet_counts)
    snippet_indices = concat_ranges(0, snippet_counts)
    bounds = np.append(
        words.offsets[doc_indices] + SNIPPET_WORDS * snippet_indices, len(tags)
    )
    snippet_toxicity = np.add.reduceat(
        np.maximum(tagger.marginals(words), tags), bounds[:-1]
    )
    importance = np.clip(snippet_toxicity, _BASE_IMPORTANCE, 1)
    text_hashes = words.texts.hashes(words.texts.offsets[:-1], words.texts.offsets[1:])
    uniform_draws = (
        mix(text_hashes[doc_indices] + snippet_indices.astype(np.uint64)) + 1.0
    ) / 2.0**64
    texts = words.texts.pieces(words.starts[bounds[:-1]], words.ends[bounds[1:] - 1])
    return pa.record_batch(
        {
            "text": texts.to_arrow(pa.string()),
            "tags": build_list_array(bounds, tags),
            "importance": importance,
            "priority": importance / uniform_draws,
        }
    )


def _fit_calibration(
    annotated: DataFrame, tagger: Tagger, max_documents: int
) -> tuple[float, ...]:
    """Fit a logistic regression by Newton's method, L2-regularized towards the prior weights."""
    text_hash = xxhash64("text").alias("doc_id")
    labels = annotated.select(text_hash, col("label").alias("toxic")).distinct()
    sampled_labels = labels.orderBy("doc_id", "toxic").limit(max_documents)
    scored = score_toxicity(annotated.select(text_hash, "text"), ToxicityModel(tagger))
    sample = scored.join(broadcast(sampled_labels), "doc_id").dropDuplicates(
        ["doc_id", "toxic"]
    )
    sample = sample.drop("spans").toArrow().sort_by("doc_id")
    targets = sample["toxic"].to_numpy()
    if targets.all() or not targets.any():
        return _PRIOR_CALIBRATION
    features = _build_calibration_features(
        sample["toxic_words"].to_numpy(), sample["n_words"].to_numpy()
    )
    weights = np.array(_PRIOR_CALIBRATION)
    for _ in range(50):
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (targets - predicted) - (weights - _PRIOR_CALIBRATION)
        hessian = (features.T * predicted * (1 - predicted)) @ features + np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(np.linalg.norm(step), 1)
    return tuple(weights)
