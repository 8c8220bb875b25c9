"""Deduplicate repeated passages using fixed-block anchors.

1. Split each document into non-overlapping blocks of half a window. Every window contains at least
   one full block, so for 20-word windows the index needs only one entry per ten windows.
2. Probe the index with the rolling hash at every word position. A match is an anchor: a position
   whose words also occur as a block elsewhere.
3. Extend anchors left and right to the full windows around them. Windows are matched by grouping
   rather than pairwise comparison, so the cost is linear in the number of documents that share a
   passage. Overlapping matches are merged into maximal duplicate spans.

A false positive in step 2 only adds a little work. Step 3 identifies windows by bucket and a second
64-bit hash, so the collision probability per window is 1 in 10^12 regardless of corpus size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripmill.llm.arrays import (
    MIX_MULTIPLIER_1,
    spans_to_mask,
    find_group_ids,
    merge_spans,
    mix,
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
)
from tripmill.llm.shards import KeyGroups, ExchangeSpec, ShardRequests, Shards
from tripmill.llm.texts import SPANS_TYPE, Texts, Words, build_span_array

_BYTES_PER_WORD = 5

# Probe bit masks: the n-gram's count in the shard (capped at 2), and whether it occurs as a block.
_OCCURRENCES, _IS_BLOCK = 3, 4


def _is_anchor_candidate(probes: np.ndarray, groups: KeyGroups) -> np.ndarray:
    is_indexed = groups.total(np.maximum, probes) >= _IS_BLOCK
    return is_indexed & (groups.total(np.add, probes & _OCCURRENCES) > 1)


def _is_later_document(doc_ids: np.ndarray, groups: KeyGroups) -> np.ndarray:
    return doc_ids > groups.total(np.minimum, doc_ids)


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every sequence of `window` words that also starts at an earlier corpus position.

    Words are split on ASCII whitespace and compared without normalization. Occurrences are ordered
    by `doc_id` and then by start position, and the first is always kept. Rows with the same
    `doc_id` are ordered by text. Duplicates are detected on the input, before any removal.

    For each row, returns `doc_id`, the remaining `text`, `n_words`, `n_removed`, and `removed` (the
    maximal duplicate spans, as half-open ranges of word indices). Each span is removed along with
    its trailing whitespace. Nothing is removed from null, empty or short text. Rows with a null id
    are dropped, extra columns are ignored, and empty input returns no rows.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    shards = Shards.of(docs)
    search = _AnchorSearch(window)
    estimated_words = shards.n_bytes // _BYTES_PER_WORD
    schema = (
        f"doc_id long, text string, n_words long, n_removed long, removed {SPANS_TYPE}"
    )
    return (
        shards.ask(
            search.probe,
            ExchangeSpec(np.uint8, bool, _is_anchor_candidate),
            estimated_words,
        )
        .ask(
            search.extend,
            ExchangeSpec(np.int64, bool, _is_later_document),
            estimated_words,
        )
        .apply(search.cut, schema)
    )


@dataclass(frozen=True)
class _AnchorSearch:
    """The three per-shard passes of anchor-based deduplication."""

    window: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def probe(self, docs: pa.Table) -> ShardRequests:
        """Build requests that index the shard's blocks and probe the index at each word position."""
        words = Texts.of(docs["text"]).words()
        ngram_hashes = mix(rolling_hashes(words.hashes(), self.block))
        keys, counts = np.unique(
            ngram_hashes[words.window_starts(self.block)], return_counts=True
        )
        n_blocks = words.counts // self.block
        block_starts = np.repeat(
            words.offsets[:-1], n_blocks
        ) + self.block * concat_ranges(0, n_blocks)
        probes = np.minimum(counts, 2)
        probes[np.searchsorted(keys, np.sort(ngram_hashes[block_starts]))] |= _IS_BLOCK
        return ShardRequests(keys, probes)

    def extend(self, docs: pa.Table, is_anchor: np.ndarray) -> ShardRequests:
        """Build requests that check whether each anchored window occurs in an earlier document."""
        words = Texts.of(docs["text"]).words()
        word_hashes = words.hashes()
        starts, keys, first_indices = self._anchored_windows(
            words, word_hashes, is_anchor
        )
        doc_ids = docs["doc_id"].to_numpy()[
            find_group_ids(words.offsets, starts)[first_indices]
        ]
        labels = rolling_hashes(word_hashes, self.window, MIX_MULTIPLIER_1)[
            starts[first_indices]
        ]
        return ShardRequests(keys, doc_ids, labels)

    def cut(
        self, docs: pa.Table, is_anchor: np.ndarray, is_duplicate: np.ndarray
    ) -> pa.Table:
        """Merge duplicate windows into spans and remove them, keeping each first occurrence."""
        words = Texts.of(docs["text"]).words()
        starts, _, first_indices = self._anchored_windows(
            words, words.hashes(), is_anchor
        )
        duplicate_starts = np.delete(starts, first_indices[~is_duplicate])
        starts, ends = merge_spans(
            duplicate_starts, duplicate_starts + self.window, words.offsets
        )
        text_ends = words.texts.offsets[find_group_ids(words.offsets, starts) + 1]
        next_word_starts = np.append(words.starts, len(words.texts.data))[ends]
        deduped_texts = words.texts.without(
            words.starts[starts], np.minimum(next_word_starts, text_ends)
        )
        cumulative_removed = lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, words.offsets)
        ]
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "text": deduped_texts.to_arrow(pa.string()),
                "n_words": words.counts,
                "n_removed": np.diff(cumulative_removed),
                "removed": build_span_array(starts, ends, words.offsets),
            }
        )

    def _anchored_windows(
        self, words: Words, word_hashes: np.ndarray, is_anchor: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchored windows' start positions, distinct keys, and each key's first index."""
        probe_starts = words.window_starts(self.block)
        _, key_indices = np.unique(
            mix(rolling_hashes(word_hashes, self.block)[probe_starts]),
            return_inverse=True,
        )
        anchors = probe_starts[is_anchor[key_indices]]
        min_starts = np.maximum(
            anchors - self.block + 1,
            words.offsets[find_group_ids(words.offsets, anchors)],
        )
        candidate_mask = spans_to_mask(
            len(word_hashes), *merge_spans(min_starts, anchors + 1, words.offsets)
        )
        starts = words.window_starts(self.window)
        starts = starts[candidate_mask[starts]]
        keys = mix(rolling_hashes(word_hashes, self.window)[starts])
        return starts, *np.unique(keys, return_index=True)
