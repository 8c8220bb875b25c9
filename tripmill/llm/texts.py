"""Vectorized splitting, hashing and slicing of Arrow text columns, backed by one byte array."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripmill.llm.arrays import (
    GOLDEN_GAMMA,
    spans_to_mask,
    find_group_ids,
    mix,
    lengths_to_offsets,
    split_by_weight,
    concat_ranges,
)

# Separator bytes for the two word-splitting modes.
WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

SPANS_TYPE = "array<struct<start: long, end: long>>"
CHUNK_BYTES = 1 << 19

_LANE_MASKS = np.array([(1 << 8 * length) - 1 for length in range(9)], np.uint64)


@dataclass(frozen=True)
class Texts:
    """Concatenated byte strings, where string `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build from a string or binary column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self, data_type: pa.DataType = pa.binary()) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(data_type, len(self.offsets) - 1, buffers)

    def lower(self) -> "Texts":
        """Lowercase ASCII letters, leaving all other bytes unchanged."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets)

    def pieces(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Extract each span as a separate string. Spans may overlap."""
        lengths = ends - starts
        index_chunks = (
            concat_ranges(starts[chunk], lengths[chunk])
            for chunk in split_by_weight(lengths, CHUNK_BYTES)
        )
        data_chunks = [self.data[indices] for indices in index_chunks]
        return Texts(
            np.concatenate([self.data[:0], *data_chunks]), lengths_to_offsets(lengths)
        )

    def reversed_pieces(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Extract spans like `pieces`, reversing the bytes of each."""
        size = len(self.data)
        return Texts(self.data[::-1], size - self.offsets[::-1]).pieces(
            size - ends, size - starts
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Remove the given sorted, disjoint spans. Spans must not cross string boundaries."""
        removed_before = lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        remaining_data = self.data[~spans_to_mask(len(self.data), starts, ends)]
        return Texts(remaining_data, self.offsets - removed_before)

    def lanes(self) -> np.ndarray:
        """Return the 8-byte window at every position as a little-endian uint64."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

    def heads(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the first eight bytes of each span as a uint64, zero-padding shorter spans."""
        return self.lanes()[starts] & _LANE_MASKS.take(ends - starts, mode="clip")

    def characters_before(self, positions: np.ndarray) -> np.ndarray:
        """Convert byte offsets in `data` to UTF-8 character offsets."""
        return positions - np.searchsorted(
            np.flatnonzero(self.data >> 6 == 0b10), positions
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of the bytes in each span."""
        acc = self.heads(starts, ends)
        lengths = ends - starts
        acc += lengths.astype(np.uint64) * GOLDEN_GAMMA
        long_spans = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_spans] - 1) >> 3
        span_indices = np.repeat(long_spans, n_tail_blocks)
        block_offsets = 8 * concat_ranges(1, n_tail_blocks)
        tail_blocks = self.heads(
            starts[span_indices] + block_offsets, ends[span_indices]
        )
        tail_blocks += block_offsets.astype(np.uint64) * GOLDEN_GAMMA
        acc[long_spans] += np.add.reduceat(
            mix(tail_blocks), lengths_to_offsets(n_tail_blocks)[:-1]
        )
        return mix(acc)

    def words(self, separators: bytes = WHITESPACE) -> "Words":
        """Split each text into words: maximal runs of bytes not in `separators`."""
        table = bytes(code not in separators for code in range(256))
        is_word_byte = np.frombuffer(self.data.tobytes().translate(table), bool)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        np.logical_and(is_word_byte[1:], is_word_byte[:-1], out=continues_word[1:-1])
        continues_word[self.offsets] = False
        starts = np.flatnonzero(is_word_byte > continues_word[:-1])
        ends = np.flatnonzero(is_word_byte > continues_word[1:]) + 1
        return Words(self, starts, ends, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class Words:
    """Word byte spans for a batch of texts. Text `i` has words `offsets[i]:offsets[i + 1]`."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return self.texts.hashes(self.starts, self.ends)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the first word index of every `width`-word window that fits within one text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))


def common_prefix_lengths(
    left: Texts,
    left_starts: np.ndarray,
    right: Texts,
    right_starts: np.ndarray,
    max_lengths: np.ndarray,
) -> np.ndarray:
    """Return the common prefix length in bytes at each pair of offsets, capped at `max_lengths`."""
    left_lanes = left.lanes()
    right_lanes = right.lanes()
    prefix_lengths = np.zeros(len(max_lengths), np.int64)
    active_pairs = np.flatnonzero(max_lengths > 0)
    depth = 0
    while len(active_pairs):
        diff_bits = left_lanes[left_starts[active_pairs] + depth]
        diff_bits ^= right_lanes[right_starts[active_pairs] + depth]
        prefix_lengths[active_pairs] += (
            np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        )
        depth += 8
        active_pairs = active_pairs[
            (diff_bits == 0) & (max_lengths[active_pairs] > depth)
        ]
    return np.minimum(prefix_lengths, max_lengths)


def adjacent_prefix_lengths(texts: Texts) -> np.ndarray:
    """Return the common prefix length of each pair of adjacent strings."""
    starts = texts.offsets[:-1]
    lengths = texts.lengths
    max_lengths = np.minimum(lengths[:-1], lengths[1:])
    return common_prefix_lengths(texts, starts[:-1], texts, starts[1:], max_lengths)


def build_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build a list column where row `i` is `values[offsets[i]:offsets[i + 1]]`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def build_span_array(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Group sorted spans by text into a `SPANS_TYPE` column, with offsets relative to each text."""
    text_starts = offsets[find_group_ids(offsets, starts)]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return build_list_array(np.searchsorted(starts, offsets), spans)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], *columns: str, size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about `size` bytes in `columns` to bound memory usage."""
    for batch in batches:
        lengths = [
            pc.binary_length(batch[name]).fill_null(0).to_numpy() for name in columns
        ]
        for rows in split_by_weight(np.sum(lengths, axis=0), size):
            yield batch[rows]
