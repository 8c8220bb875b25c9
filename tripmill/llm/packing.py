"""Pack token ids into fixed-length training sequences using best-fit decreasing bin packing.

Implements Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Only documents longer
than the sequence length are split, into full-length segments and a remainder, so no tokens are
dropped. Segments are then assigned, longest first, to the sequence with the tightest fit.

Each task packs its own partition in pools of several hundred sequences, which avoids a shuffle and
bounds memory usage. At that pool size, padding overhead is about one sequence per pool.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, make_valid_utf8, monotonically_increasing_id

from tripmill.llm.arrays import (
    changes,
    lengths_to_group_ids,
    lengths_to_offsets,
    concat_ranges,
)
from tripmill.llm.corpus import select_id_and_text
from tripmill.llm.texts import Texts, iter_chunks, build_list_array
from tripmill.llm.tokenizer import Encoder, Vocabulary
from tripmill.sources.tables import read_stored_table

POOL_BYTES = 4 << 20
ROW_GROUP_BYTES = 32 << 20

_SEQUENCES_SCHEMA = """n_tokens int, input_ids binary, position_ids binary, cu_seqlens array<int>,
    doc_ids array<long>, doc_offsets array<long>"""


def pack_documents(
    docs: DataFrame,
    length: int = 2048,
    vocabulary_path: str | None = None,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of `length` tokens, one row per sequence.

    `vocabulary_path` points to a `.tiktoken`, `.json` or `.model` file; see `tokenizer.Vocabulary`.

    Output columns:

    - `sequence_id`, `length`, and `n_tokens` (the number of non-padding tokens).
    - `input_ids`: `length` little-endian integers, uint16 if the vocabulary fits and uint32
      otherwise. The vocabulary's EOS token is appended to each document and also used for padding.
    - `position_ids`: `length` positions, reset to 0 at each segment and set to 0 for padding.
    - `cu_seqlens`: cumulative segment lengths, starting at 0.
    - `doc_ids` and `doc_offsets`: each segment's source document and token offset within it.

    Null or empty text yields only the EOS token, and special-token strings are encoded as plain
    text. Duplicate rows are packed once per occurrence. Segments of equal length are assigned in
    `doc_id` order, so the output is deterministic for the same input files. Rows with a null id
    are dropped, extra columns are ignored, and empty input returns no rows.
    """
    if length < 1:
        raise ValueError("a sequence needs room for at least one token")
    vocabulary = Vocabulary.read(vocabulary_path)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for pool in _iter_pools(batches, pool_bytes):
            encoder = encoder or vocabulary.encoder()
            yield _pack_pool(pool, encoder, length)

    sanitized_df = select_id_and_text(docs).withColumn("text", make_valid_utf8("text"))
    packed_df = sanitized_df.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition, _SEQUENCES_SCHEMA
    )
    return packed_df.select(
        monotonically_increasing_id().alias("sequence_id"),
        lit(length).alias("length"),
        "*",
    )


def write_sequences(sequences_df: DataFrame, path: str) -> DataFrame:
    """Write packed sequences to a new directory as Parquet for `Matrices.of`, and read them back.

    Row groups are kept small because a training data loader holds a whole row group in memory.
    """
    options = {
        "parquet.enable.dictionary": False,
        "parquet.block.size": ROW_GROUP_BYTES,
    }
    sequences_df.write.options(compression="zstd", **options).parquet(path)
    return read_stored_table(sequences_df.sparkSession, path, sequences_df.schema)


@dataclass(frozen=True)
class Matrices:
    """A batch of packed sequences as NumPy arrays for training.

    `input_ids` and `position_ids` have one row per sequence. `cu_seqlens` holds the segment
    boundaries in the flattened matrix, as required by variable-length attention, and treats
    padding as a segment.
    """

    input_ids: np.ndarray
    position_ids: np.ndarray
    cu_seqlens: np.ndarray
    n_tokens: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "Matrices":
        """Convert a non-empty batch of `pack_documents` rows. The id arrays are zero-copy views."""
        n_sequences = len(batch)
        length = batch["length"][0].as_py()

        def to_matrix(col_name: str) -> np.ndarray:
            data = Texts.of(batch[col_name]).data
            return data.view(f"<u{len(data) // (n_sequences * length)}").reshape(
                n_sequences, length
            )

        cu_seqlens = batch["cu_seqlens"]
        row_indices = lengths_to_group_ids(cu_seqlens.value_lengths().to_numpy())
        flat_offsets = np.append(
            cu_seqlens.flatten().to_numpy() + length * row_indices, n_sequences * length
        )
        return cls(
            to_matrix("input_ids"),
            to_matrix("position_ids"),
            flat_offsets[changes(flat_offsets)],
            batch["n_tokens"].to_numpy(),
        )


class _OpenBins:
    """Open bins indexed by remaining capacity, with a segment tree for log-time best-fit lookup.

    Leaf `r` represents the bins with remaining capacity `r`. A node is set if its subtree contains
    at least one bin.
    """

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.occupied = [False] * (2 * self.leaves)
        self.with_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, bin_id: int, remaining: int) -> None:
        self.with_room[remaining].append(bin_id)
        node = self.leaves + remaining
        while node and not self.occupied[node]:
            self.occupied[node] = True
            node >>= 1

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for `size` as (bin id, remaining capacity), or None if none fits."""
        node = self.leaves + size
        while not self.occupied[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.occupied[2 * node])
        remaining = node - self.leaves
        bin_id = self.with_room[remaining].pop()
        is_empty = not self.with_room[remaining]
        while node and is_empty:
            self.occupied[node] = False
            is_empty = not self.occupied[node ^ 1]
            node >>= 1
        return bin_id, remaining


def best_fit(sizes: Iterable[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Assign each size, in order, to its best-fit bin and yield (bin id, offset within the bin)."""
    bins, n_bins = _OpenBins(capacity), 0
    for size in sizes:
        bin_id, remaining = bins.take_tightest(size) or (n_bins, capacity)
        n_bins = max(n_bins, bin_id + 1)
        if remaining > size:
            bins.put(bin_id, remaining - size)
        yield bin_id, capacity - remaining


def _iter_pools(
    batches: Iterator[pa.RecordBatch], pool_bytes: int
) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for chunk in iter_chunks(batches, "text", size=max(pool_bytes // 16, 1)):
        buffer.append(chunk)
        buffered_bytes += chunk.nbytes
        if buffered_bytes >= pool_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _matrix_to_binary_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1) * matrix[0].nbytes
    return Texts(matrix.ravel().view(np.uint8), offsets).to_arrow()


def _pack_pool(docs: pa.Table, encoder: Encoder, length: int) -> pa.RecordBatch:
    token_ids, offsets = encoder.encode(Texts.of(docs["text"]))
    n_segments = -(-np.diff(offsets) // length)
    doc_indices, doc_offsets = lengths_to_group_ids(n_segments), length * concat_ranges(
        0, n_segments
    )
    sizes = np.minimum(np.diff(offsets)[doc_indices] - doc_offsets, length)

    longest_first = np.argsort(-sizes, kind="stable")
    bin_ids, bin_offsets = np.array(
        list(best_fit(sizes[longest_first].tolist(), length))
    ).T
    bin_order = np.argsort(bin_ids, kind="stable")
    bin_ids = bin_ids[bin_order]
    bin_offsets = bin_offsets[bin_order]
    doc_indices, doc_offsets, sizes = (
        arr[longest_first[bin_order]] for arr in (doc_indices, doc_offsets, sizes)
    )

    positions = np.arange(length, dtype="<u2" if length <= 1 << 16 else "<u4")
    input_ids = np.full((bin_ids[-1] + 1, length), encoder.end_id, encoder.id_type)
    position_ids = np.zeros(input_ids.shape, positions.dtype)
    for bin_id, bin_offset, start, size in zip(
        bin_ids, bin_offsets, offsets[doc_indices] + doc_offsets, sizes
    ):
        input_ids[bin_id, bin_offset : bin_offset + size] = token_ids[
            start : start + size
        ]
        position_ids[bin_id, bin_offset : bin_offset + size] = positions[:size]

    list_offsets = lengths_to_offsets(np.bincount(bin_ids))
    segment_ends = (bin_offsets + sizes).astype(np.int32)
    return pa.record_batch(
        {
            "n_tokens": segment_ends[list_offsets[1:] - 1],
            "input_ids": _matrix_to_binary_array(input_ids),
            "position_ids": _matrix_to_binary_array(position_ids),
            "cu_seqlens": build_list_array(
                list_offsets + np.arange(len(list_offsets)),
                np.insert(segment_ends, list_offsets[:-1], 0),
            ),
            "doc_ids": build_list_array(
                list_offsets, docs["doc_id"].to_numpy()[doc_indices]
            ),
            "doc_offsets": build_list_array(list_offsets, doc_offsets),
        }
    )
