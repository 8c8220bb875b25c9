"""Detect benchmark contamination in a corpus with a prefix-filtered set containment join.

Each window of a benchmark item is a set of word shingles, and can occur in a document only if the
document contains all of them. Under any shingle ordering, the first shingle is therefore a
sufficient prefix; ordering by ascending corpus frequency minimizes the number of candidates.

1. The first pass counts the corpus frequency of each benchmark shingle.
2. The second pass joins every document shingle to the windows that use it as their prefix. Length
   and position filters discard candidates that would cross a document boundary. The remaining
   candidates are verified word by word.

The benchmark is the broadcast side. It is split into size-bounded blocks that are joined
independently, so the corpus is scanned twice per block and its texts are never shuffled. The first
block produces a row for every document, and later blocks contribute only their hits.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_set,
    concat_ws,
    flatten,
    floor,
    lit,
    octet_length,
    size,
    sort_array,
    xxhash64,
)

from tripmill.llm.arrays import (
    find_sorted,
    lengths_to_group_ids,
    find_group_ids,
    merge_spans,
    mix,
    lengths_to_offsets,
    split_by_weight,
    concat_ranges,
    rolling_hashes,
)
from tripmill.llm.corpus import (
    select_id_and_text,
    join_by_document,
    share,
    text_or_empty,
)
from tripmill.llm.texts import (
    NON_ALPHANUMERIC,
    Texts,
    Words,
    iter_chunks,
    build_list_array,
)
from tripmill.plans.lineage import store
from tripmill.plans.ordering import with_exclusive_running_sum

BLOCK_BYTES = 4 << 20
SHINGLE_WORDS = 3

_CANDIDATE_BATCH_SIZE = 1 << 18
_DOCUMENT_KEYS = ["doc_id", "text_hash"]
_HIT_COLUMNS = ["hit_words", "item_ids"]
_MATCHES_SCHEMA = """doc_id long, text_hash long, n_words long,
    hit_words array<long>, item_ids array<string>"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find where documents contain `window` consecutive words from a `benchmark` item.

    `benchmark` has `item_id` and `text` columns. Words are runs of ASCII letters, digits and
    non-ASCII characters, with A to Z lowercased. An item shorter than `window` is a single window,
    and an item with no words matches nothing. Items that share an id count as one; items with a
    null id produce hits but are omitted from `item_ids`. Each broadcast holds at most
    `block_bytes` of items, plus one item.

    Returns, for each input row, `doc_id`, `n_words`, `hit_words` (zero-based positions of the words
    covered by any match), `item_ids` (sorted strings) and `contaminated`. A null text has no words,
    and duplicate rows each get a result. Rows with a null id are dropped, other columns are
    ignored, and an empty corpus returns no rows.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    docs = select_id_and_text(docs)
    first, *others = (
        _join_block(docs, items, window)
        for items in _iter_benchmark_blocks(benchmark, block_bytes)
    )
    matches = _merge_hits(first, others) if others else first
    return matches.select(
        "doc_id",
        "n_words",
        "hit_words",
        sort_array(array_distinct(array_compact("item_ids"))).alias("item_ids"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def _merge_hits(matches: DataFrame, other_matches: list[DataFrame]) -> DataFrame:
    """Merge each document's hits in `matches` with its hits from the other blocks."""
    additional_hits = (
        reduce(DataFrame.unionByName, other_matches)
        .filter(size("hit_words") > 0)
        .groupBy(*_DOCUMENT_KEYS)
        .agg(
            *(
                flatten(collect_set(name)).alias(f"further_{name}")
                for name in _HIT_COLUMNS
            )
        )
    )
    merged_columns = {
        name: coalesce(sort_array(array_union(name, f"further_{name}")), name)
        for name in _HIT_COLUMNS
    }
    return join_by_document(
        matches, additional_hits, "left", _DOCUMENT_KEYS
    ).withColumns(merged_columns)


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Collect the distinct items one block at a time. Always yields at least one block."""
    items = benchmark.select(
        col("item_id").cast("string"), text_or_empty().alias("text")
    ).distinct()
    item_bytes = octet_length(concat_ws(" ", "item_id", "text"))
    with_sizes = items.withColumns({"everything": lit(0), "size": item_bytes})
    with_offsets = with_exclusive_running_sum(
        with_sizes, ["everything"], ["text", "item_id"], "size", "before"
    )
    block_id = floor(col("before") / block_bytes).alias("block")
    stored = store(
        with_offsets.select("item_id", "text", block_id), blocks=collect_set("block")
    )
    for block in sorted(stored.measures["blocks"]) or [0]:
        yield stored.rows.filter(col("block") == block).toArrow()


def _tokenize(column: pa.Array | pa.ChunkedArray) -> Words:
    return Texts.of(column).lower().words(NON_ALPHANUMERIC)


def _hash_ngrams(
    hashes: np.ndarray, starts: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    """Hash the word n-grams with the given start positions and widths."""
    keys = np.zeros(len(starts), np.uint64)
    for width in np.unique(widths).tolist():
        keys[widths == width] = rolling_hashes(hashes, width)[starts[widths == width]]
    return mix(keys)


@dataclass(frozen=True)
class _Windows:
    """A block's distinct windows, stored as spans of `words`, and the items containing each."""

    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    item_offsets: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "_Windows":
        words = _tokenize(items["text"])
        hashes = words.hashes()
        widths = np.minimum(words.counts, window)
        window_counts = np.where(widths > 0, words.counts - widths + 1, 0)
        starts = concat_ranges(words.offsets[:-1], window_counts)
        item_indices = lengths_to_group_ids(window_counts)
        keys = _hash_ngrams(hashes, starts, widths[item_indices])
        _, first_indices, key_counts = np.unique(
            keys, return_index=True, return_counts=True
        )
        return cls(
            hashes,
            starts[first_indices],
            widths[item_indices[first_indices]],
            lengths_to_offsets(key_counts),
            item_indices[np.argsort(keys)],
            items["item_id"].combine_chunks(),
        )

    def shingles(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each position, the windows with a shingle there, and those shingles' hashes."""
        widths = np.minimum(self.lengths, SHINGLE_WORDS)
        for position in range(np.max(self.lengths - widths, initial=0) + 1):
            window_indices = np.flatnonzero(self.lengths - widths >= position)
            starts = self.starts[window_indices] + position
            yield position, window_indices, _hash_ngrams(
                self.words, starts, widths[window_indices]
            )

    def ids_by_text(
        self, text_indices: np.ndarray, window_indices: np.ndarray, n_texts: int
    ) -> pa.ListArray:
        """Return the matched item ids for each text, given matching (text, window) index pairs."""
        text_indices, window_indices = np.unique([text_indices, window_indices], axis=1)
        sizes = (
            self.item_offsets[window_indices + 1] - self.item_offsets[window_indices]
        )
        pairs = [
            np.repeat(text_indices, sizes),
            self.items[concat_ranges(self.item_offsets[window_indices], sizes)],
        ]
        text_indices, item_indices = np.unique(pairs, axis=1)
        offsets = np.searchsorted(text_indices, np.arange(n_texts + 1))
        return build_list_array(offsets, self.item_ids.take(item_indices))


@dataclass(frozen=True)
class _ShingleSet:
    """Sorted shingle hashes, with a prefilter on their high bits that rejects most misses."""

    keys: np.ndarray
    widths: list[int]
    shift: int
    present: np.ndarray

    @classmethod
    def of(cls, shingles: np.ndarray, windows: _Windows) -> "_ShingleSet":
        keys = np.unique(shingles)
        bits = min(len(shingles).bit_length() + 5, 24)
        present = np.zeros(1 << bits, bool)
        present[keys >> (64 - bits)] = True
        widths = np.unique(np.minimum(windows.lengths, SHINGLE_WORDS)).tolist()
        return cls(keys, widths or [SHINGLE_WORDS], 64 - bits, present)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the word positions where matching shingles start, and their indices in `keys`."""
        positions, key_indices = [], []
        for width in self.widths:
            shingles = mix(rolling_hashes(hashes, width))
            candidates = np.flatnonzero(
                self.present[(shingles >> self.shift).view(np.int64)]
            )
            found, indices = find_sorted(self.keys, shingles[candidates])
            positions.append(candidates[found])
            key_indices.append(indices)
        return np.concatenate(positions), np.concatenate(key_indices)


@dataclass(frozen=True)
class _PrefixIndex:
    """An inverted index of windows, keyed by each window's rarest shingle.

    `listed` holds the posting lists, and `place` holds that shingle's position in each window.
    """

    windows: _Windows
    prefixes: _ShingleSet
    offsets: np.ndarray
    listed: np.ndarray
    place: np.ndarray

    @classmethod
    def of(
        cls, windows: _Windows, shingles: _ShingleSet, counts: np.ndarray
    ) -> "_PrefixIndex":
        n_windows = len(windows.starts)
        rarest = np.zeros(n_windows, np.uint64)
        positions = np.zeros(n_windows, np.int64)
        min_freqs = np.full(n_windows, np.iinfo(np.int64).max)
        for position, window_indices, keys in windows.shingles():
            freqs = counts[np.searchsorted(shingles.keys, keys)]
            is_rarer = freqs < min_freqs[window_indices]
            to_update = window_indices[is_rarer]
            min_freqs[to_update], rarest[to_update], positions[to_update] = (
                freqs[is_rarer],
                keys[is_rarer],
                position,
            )
        _, posting_sizes = np.unique(rarest, return_counts=True)
        prefixes = _ShingleSet.of(rarest, windows)
        return cls(
            windows,
            prefixes,
            lengths_to_offsets(posting_sizes),
            np.argsort(rarest),
            positions,
        )

    def occurrences(self, words: Words) -> np.ndarray:
        """Return a two-row array with the start position and window index of each match."""
        hashes = words.hashes()
        positions, key_indices = self.prefixes.find(hashes)
        posting_sizes = self.offsets[key_indices + 1] - self.offsets[key_indices]
        verified = [np.zeros((2, 0), np.int64)]
        for batch in split_by_weight(posting_sizes, _CANDIDATE_BATCH_SIZE):
            candidates = self.listed[
                concat_ranges(self.offsets[key_indices[batch]], posting_sizes[batch])
            ]
            prefix_starts = np.repeat(positions[batch], posting_sizes[batch])
            text_indices = find_group_ids(words.offsets, prefix_starts)
            starts = prefix_starts - self.place[candidates]
            ends = starts + self.windows.lengths[candidates]
            in_bounds = (starts >= words.offsets[text_indices]) & (
                ends <= words.offsets[text_indices + 1]
            )
            verified.append(
                self._verify(hashes, starts[in_bounds], candidates[in_bounds])
            )
        return np.concatenate(verified, axis=1)

    def _verify(
        self, hashes: np.ndarray, starts: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        lengths = self.windows.lengths[candidates]
        expected = self.windows.words[
            concat_ranges(self.windows.starts[candidates], lengths)
        ]
        word_matches = hashes[concat_ranges(starts, lengths)] == expected
        is_match = np.logical_and.reduceat(
            word_matches, lengths_to_offsets(lengths)[:-1]
        )
        return np.stack([starts[is_match], candidates[is_match]])


def _count_corpus_shingles(docs: DataFrame, shingles: _ShingleSet) -> np.ndarray:
    """Count the occurrences of each shingle across all documents."""
    get_shingle_set = share(docs.sparkSession, shingles)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle_set = get_shingle_set()
        totals = np.zeros(len(shingle_set.keys), np.int64)
        for chunk in iter_chunks(batches, "text"):
            np.add.at(totals, shingle_set.find(_tokenize(chunk["text"]).hashes())[1], 1)
        yield pa.record_batch(
            {"slot": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "slot long, count long"
    )
    totals = partial_counts.groupBy("slot").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(len(shingles.keys), np.int64)
    counts[totals["slot"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _join_block(docs: DataFrame, items: pa.Table, window: int) -> DataFrame:
    windows = _Windows.of(items, window)
    shingles = _ShingleSet.of(
        np.concatenate([keys for *_, keys in windows.shingles()]), windows
    )
    counts = _count_corpus_shingles(docs, shingles)
    get_index = share(docs.sparkSession, _PrefixIndex.of(windows, shingles, counts))

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = get_index()
        for chunk in iter_chunks(batches, "text"):
            words = _tokenize(chunk["text"])
            starts, window_indices = index.occurrences(words)
            span_starts, span_ends = merge_spans(
                starts, starts + index.windows.lengths[window_indices], words.offsets
            )
            hit_positions = concat_ranges(span_starts, span_ends - span_starts)
            positions_in_text = (
                hit_positions
                - words.offsets[find_group_ids(words.offsets, hit_positions)]
            )
            text_indices = find_group_ids(words.offsets, starts)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "text_hash": chunk["text_hash"],
                    "n_words": words.counts,
                    "hit_words": build_list_array(
                        np.searchsorted(hit_positions, words.offsets), positions_in_text
                    ),
                    "item_ids": index.windows.ids_by_text(
                        text_indices, window_indices, len(chunk)
                    ),
                }
            )

    return docs.withColumn("text_hash", xxhash64("text")).mapInArrow(
        match_partition, _MATCHES_SCHEMA
    )
