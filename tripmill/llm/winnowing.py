"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

A rolling hash is computed for every k-gram of `gram` bytes. From each `window` consecutive hashes,
the minimum is selected along with its position, breaking ties by taking the rightmost. Two texts
that share a passage of `gram + window - 1` bytes are guaranteed to share a selected hash from it,
and shared passages shorter than `gram` are not detected. No shuffle is required.
"""

from base64 import b64encode
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import starmap

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tripmill.llm.arrays import (
    GOLDEN_GAMMA,
    changes,
    spans_to_mask,
    find_sorted,
    mix,
    rolling_hashes,
)
from tripmill.llm.corpus import select_id_and_text
from tripmill.llm.texts import Texts, iter_chunks, build_list_array

_BLOCK_BYTES = 1 << 16


@dataclass(frozen=True)
class WinnowingConfig:
    """Winnowing parameters: the k-gram size `gram` (noise threshold) and the `window` size.

    Fingerprints are only comparable when computed with the same config.
    """

    gram: int = 16
    window: int = 35

    def __post_init__(self) -> None:
        if min(self.gram, self.window) < 1:
            raise ValueError("gram and window must be at least 1")

    @property
    def guarantee(self) -> int:
        """The minimum length in bytes at which a shared passage is guaranteed to be detected."""
        return self.gram + self.window - 1

    def select(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Winnow `texts` and return the selected positions (ascending) and their hashes."""
        hashes = mix(rolling_hashes(texts.data + np.uint64(GOLDEN_GAMMA), self.gram))
        starts = texts.offsets[:-1]
        lengths = texts.lengths
        has_partial_gram = (lengths > 0) & (lengths < self.gram)
        has_partial_window = (lengths >= self.gram) & (lengths < self.guarantee)
        has_full_window = lengths >= self.guarantee

        last_gram_starts = (starts + lengths - self.gram)[has_partial_window, None]
        reversed_positions = np.maximum(
            last_gram_starts - np.arange(self.window), starts[has_partial_window, None]
        )
        partial_window_minima = reversed_positions[
            np.arange(len(reversed_positions)),
            hashes[reversed_positions].argmin(axis=1),
        ]
        full_window_minima = self._minima(
            hashes,
            starts[has_full_window],
            lengths[has_full_window] - self.guarantee + 1,
        )

        gram_positions = np.concatenate([full_window_minima, partial_window_minima])
        positions = np.concatenate([gram_positions, starts[has_partial_gram]])
        whole_text_hashes = texts.hashes(
            starts[has_partial_gram], (starts + lengths)[has_partial_gram]
        )
        order = np.argsort(positions, kind="stable")
        order = order[changes(positions[order])]
        return (
            positions[order],
            np.concatenate([hashes[gram_positions], whole_text_hashes])[order],
        )

    def _minima(
        self, hashes: np.ndarray, starts: np.ndarray, window_counts: np.ndarray
    ) -> np.ndarray:
        """Return the rightmost-minimum positions for `window_counts[i]` windows from `starts[i]`.

        The selection only changes when a new minimum enters the window or the previous one leaves
        it, and only the second case requires rescanning the window.
        """
        if not len(starts):
            return starts
        rolling_min, width = hashes, 1
        while width < self.window:
            step = min(width, self.window - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        is_valid_window = spans_to_mask(
            len(rolling_min), starts, starts + window_counts
        )
        new_min_windows = np.flatnonzero(
            is_valid_window & (rolling_min == hashes[self.window - 1 :])
        )
        rescan_windows = np.append(
            starts,
            np.flatnonzero(is_valid_window[1:] & (rolling_min[1:] > rolling_min[:-1]))
            + 1,
        )
        offsets_from_right = sliding_window_view(hashes, self.window)[
            rescan_windows, ::-1
        ].argmin(axis=1)
        return (
            np.concatenate([new_min_windows, rescan_windows - offsets_from_right])
            + self.window
            - 1
        )


@dataclass(frozen=True)
class _Prints:
    """Fingerprints for a batch of texts. Hashes of text `i` are at `offsets[i]:offsets[i + 1]`."""

    hashes: np.ndarray
    positions: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, config: WinnowingConfig) -> "_Prints":
        texts = Texts.of(column)
        positions, hashes = config.select(texts)
        offsets = np.searchsorted(positions, texts.offsets)
        return cls(
            hashes, positions - texts.offsets[:-1].repeat(np.diff(offsets)), offsets
        )

    def each(self) -> list[np.ndarray]:
        return np.split(self.hashes, self.offsets[1:-1])

    def spelled(self) -> pa.Array:
        return pa.array([b64encode(hashes) for hashes in self.each()], pa.string())


def fingerprint_documents(
    docs: DataFrame, config: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Return each row's `doc_id`, selected `hashes`, their byte `positions`, and `fingerprint`.

    The fingerprint is the Base64 encoding of the hashes. To find shared passages, explode and join
    on the hashes, then use the positions to locate the matches. Texts are hashed as UTF-8 bytes.
    A text shorter than one window yields its minimum hash, a text shorter than one k-gram yields a
    hash of the whole text, and a null or empty text yields no hashes. Duplicate rows get identical
    results. Rows with a null ID are dropped, other columns are ignored, and empty input returns
    no rows.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches, "text", size=_BLOCK_BYTES):
            fingerprints = _Prints.of(batch["text"], config)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "hashes": build_list_array(
                        fingerprints.offsets, fingerprints.hashes.view(np.int64)
                    ),
                    "positions": build_list_array(
                        fingerprints.offsets, fingerprints.positions
                    ),
                    "fingerprint": fingerprints.spelled(),
                }
            )

    schema = (
        "doc_id long, hashes array<long>, positions array<long>, fingerprint string"
    )
    return select_id_and_text(docs).mapInArrow(fingerprint_batches, schema)


def compare_texts(
    df: DataFrame,
    base_col: str,
    other_cols: Sequence[str],
    config: WinnowingConfig = WinnowingConfig(),
) -> DataFrame:
    """Fingerprint string columns and compare each of `other_cols` with `base_col`, row by row.

    Each such column `x` is replaced by `x_fingerprint`, as in `fingerprint_documents`. For each of
    `other_cols`, `near_x` is the Jaccard similarity between its hashes and those of `base_col`; two
    null or empty texts score 1. Returns one row per input row. Remaining columns pass through
    unless their names collide with an output column.
    """
    text_cols = [base_col, *other_cols]
    output_types = {f"{name}_fingerprint": StringType() for name in text_cols}
    output_types |= {f"near_{name}": DoubleType() for name in other_cols}
    df = df.drop(*output_types)
    passthrough_schema = df.drop(*text_cols).schema

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(
            batches, *text_cols, size=_BLOCK_BYTES * len(text_cols)
        ):
            base, *others = (_Prints.of(batch[name], config) for name in text_cols)
            base_hashes = [_unique_hashes(hashes) for hashes in base.each()]
            encoded = [fingerprints.spelled() for fingerprints in (base, *others)]
            similarities = [
                pa.array(map(_jaccard_similarity, base_hashes, other.each()), "double")
                for other in others
            ]
            columns = [
                *batch.select(passthrough_schema.names).columns,
                *encoded,
                *similarities,
            ]
            yield pa.record_batch(columns, [*passthrough_schema.names, *output_types])

    return df.mapInArrow(
        compare_batches,
        StructType([*passthrough_schema, *starmap(StructField, output_types.items())]),
    )


def _unique_hashes(hashes: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    return sorted_hashes[changes(sorted_hashes)]


def _jaccard_similarity(distinct: np.ndarray, hashes: np.ndarray) -> float:
    other_distinct = _unique_hashes(hashes)
    intersection_size = len(find_sorted(distinct, other_distinct)[0])
    union_size = len(distinct) + len(other_distinct) - intersection_size
    return intersection_size / union_size if union_size else 1.0
