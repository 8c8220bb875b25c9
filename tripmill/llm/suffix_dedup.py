"""Exact substring deduplication using a suffix array built by prefix-free parsing.

Based on Boucher et al., "Prefix-free parsing for building big BWTs" (2019). A rolling hash selects
trigger strings, which split the corpus into phrases that start and end with a trigger. The distinct
phrases form the dictionary, and a text's sequence of phrases is its parse. No phrase suffix longer
than a trigger is a prefix of another, so two corpus suffixes can be ordered by their phrase
suffixes, with ties broken by the parse suffixes that follow.

1. Parse the corpus. A repeat cannot fully contain a unique phrase, which filters out most text.
2. Sort the dictionary suffixes. A repeat is detected at its leftmost start within a phrase, so only
   left-maximal suffixes (where phrases diverge when read backwards) need to be ranked.
3. Sort the parse suffixes, encoded as sequences of those ranks and truncated to the repeat length.
   A suffix that starts mid-phrase goes into the same sort, keyed by its own rank followed by the
   next parse suffix. This gives the corpus suffix order using a tenth of the bytes.
4. A suffix has its longest common prefix with one of its two neighbours. Count the shared phrases,
   compare the first mismatching pair byte by byte, and remove matches that are long enough.

Both suffix arrays are range partitioned and only adjacent rows are compared, so duplicates are
spread across tasks no matter how many there are.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    monotonically_increasing_id,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tripmill.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_group_ids,
    find_group_ids,
    merge_spans,
    mix,
    lengths_to_offsets,
    split_by_weight,
    concat_ranges,
    rolling_hashes,
)
from tripmill.llm.shards import KeyGroups, ExchangeSpec, ShardRequests, Shards
from tripmill.llm.texts import (
    SPANS_TYPE,
    Texts,
    adjacent_prefix_lengths,
    common_prefix_lengths,
    build_list_array,
    build_span_array,
)
from tripmill.plans.lineage import Workspace, materialize, workspace

TRIGGER_BYTES = 16

_PHRASES_PER_MIN_MATCH = 10
_HASH_BATCH_SIZE = 1 << 16
_RANK_BATCH_SIZE = 1 << 20
_BATCH_BYTES = 8 << 20
_BLOCK_BITS = 12
_OCCURRENCE_COLUMNS = ["start", "length", "room", "follow"]
_PHRASE_KEY = ["phrase_high", "phrase_low"]
_MATCHES_SCHEMA = "shard int, start long, shared int, other long, key binary"

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


def remove_repeated_bytes(docs: DataFrame, min_length: int = 400) -> DataFrame:
    """Remove every substring of at least `min_length` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including the first. Matches are computed on the original input.
    They may overlap or fall within a single document, but never cross a document boundary.

    Returns one row per input row with `doc_id`, `n_bytes`, the maximal `removed` byte spans, and
    the `kept` bytes, which may not be valid UTF-8. Nothing is removed from null, empty or short
    texts. Duplicate rows count as repeats. Rows with a null id are dropped, other columns are
    ignored, and empty input returns no rows.
    """
    if min_length <= TRIGGER_BYTES:
        raise ValueError(
            f"repeats must be longer than a trigger, {TRIGGER_BYTES} bytes"
        )
    shards = Shards.of(docs)
    parser = _Parser(min_length)
    with workspace(docs.sparkSession) as ws:
        candidates = _extract_candidate_phrases(shards, parser, ws)
        suffixes = ws.materialize(_dictionary_suffixes(candidates, parser))
        dictionary, rank_bytes = _rank_suffixes(suffixes, ws)
        ranked = candidates.join(suffixes.join(dictionary, "suffix"), _PHRASE_KEY)
        adjacent_matches = _compare_adjacent_suffixes(
            _build_sort_keys(shards, parser, ranked, rank_bytes), rank_bytes, ws
        )
        matches = materialize(_join_mismatch_phrases(adjacent_matches, dictionary))
    schema = f"doc_id long, n_bytes long, removed {SPANS_TYPE}, kept binary"
    return shards.meet(matches, parser.cut, schema)


def _is_repeated(counts: np.ndarray, groups: KeyGroups) -> np.ndarray:
    return groups.total(np.add, counts) > 1


def _extract_candidate_phrases(
    shards: Shards, parser: "_Parser", ws: Workspace
) -> DataFrame:
    """Return each shard's candidate phrases, reversed (`backwards`), and occurrences (`places`)."""
    exchange_spec = ExchangeSpec(np.uint8, bool, _is_repeated)
    repeat_flags = shards.ask(
        parser.count_phrases, exchange_spec, shards.n_bytes // parser.spacing
    )
    places_type = (
        f"array<struct<{', '.join(f'{name}: int' for name in _OCCURRENCE_COLUMNS)}>>"
    )
    candidates = repeat_flags.apply(
        parser.used_phrases, f"shard int, backwards binary, places {places_type}"
    )
    return _with_phrase_ids(ws.materialize(candidates))


def _with_phrase_ids(phrases: DataFrame) -> DataFrame:
    return phrases.withColumns(
        {name: xxhash64(lit(name), "backwards") for name in _PHRASE_KEY}
    )


def _dictionary_suffixes(candidates: DataFrame, parser: "_Parser") -> DataFrame:
    """Return the phrase suffixes to rank, each with its byte offset in the phrase (`skip`)."""
    sorted_phrases = candidates.select("backwards").distinct().sort("backwards")
    schema = "phrase_high long, phrase_low long, suffix binary, skip long"
    return _with_phrase_ids(sorted_phrases).mapInArrow(
        parser.left_maximal_suffixes, schema
    )


def _rank_suffixes(suffixes: DataFrame, ws: Workspace) -> tuple[DataFrame, int]:
    """Return the dictionary's suffix array (`suffix`, `rank`) and the byte width of a rank."""
    sorted_suffixes = suffixes.select("suffix").distinct().sort("suffix")
    partition_id = shiftright("place", _ROW_BITS)
    row_index = col("place") % (1 << _ROW_BITS)
    indexed = sorted_suffixes.withColumn("place", monotonically_increasing_id())
    stored = ws.store(
        indexed, parts=F.max(partition_id) + 1, stride=F.max(row_index) + 1
    )
    n_partitions = stored.measures["parts"] or 1
    stride = stored.measures["stride"] or 1
    dictionary = stored.rows.select(
        "suffix", (partition_id * stride + row_index).alias("rank")
    )
    return dictionary, -(-(n_partitions * stride).bit_length() // 8)


def _build_sort_keys(
    shards: Shards, parser: "_Parser", ranked: DataFrame, rank_bytes: int
) -> DataFrame:
    """Build a sort `key` for every corpus suffix at which a repeat can start."""
    occurrences = ranked.select("shard", "rank", "skip", inline("places"))

    def encode_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return parser.sort_keys(pa.Table.from_batches(batches), rank_bytes)

    by_shard = shards.deal(occurrences).groupBy("shard")
    return by_shard.applyInArrow(encode_keys, "key binary, shard int, start long")


def _compare_adjacent_suffixes(
    keys: DataFrame, rank_bytes: int, ws: Workspace
) -> DataFrame:
    """Sort the suffixes and compare adjacent rows within partitions, then across their boundaries.

    The second pass only reads the first and last suffix of each partition.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_row = None
        for batch in batches:
            if last_row is None:
                yield _build_boundary_record(batch[:1])
            yield _find_longest_matches(
                batch if last_row is None else pa.concat_batches([last_row, batch]),
                rank_bytes,
            )
            last_row = batch[-1:]
        if last_row is not None:
            yield _build_boundary_record(last_row)

    sorted_keys = keys.repartitionByRange("key", "shard", "start").sortWithinPartitions(
        "key"
    )
    local_matches = ws.materialize(sorted_keys.mapInArrow(compare, _MATCHES_SCHEMA))
    boundaries = (
        local_matches.filter(col("key").isNotNull()).select(*keys.columns).distinct()
    )
    boundary_matches = (
        boundaries.repartition(1)
        .sortWithinPartitions("key")
        .mapInArrow(compare, _MATCHES_SCHEMA)
    )
    return local_matches.unionByName(boundary_matches).filter(col("shared") > 0)


def _build_boundary_record(suffix: pa.RecordBatch) -> pa.RecordBatch:
    null_match = {"shared": pa.nulls(1, pa.int32()), "other": pa.nulls(1, pa.int64())}
    location = {"shard": suffix["shard"], "start": suffix["start"]}
    return pa.record_batch({**location, **null_match, "key": suffix["key"]})


def _find_longest_matches(suffixes: pa.RecordBatch, rank_bytes: int) -> pa.RecordBatch:
    """Match each sorted suffix to the neighbour(s) with the longest common prefix (LCP).

    `shared` is the LCP length in ranks. `other` is the neighbour's first mismatching rank, or null
    if either key ends there.
    """
    keys = Texts.of(suffixes["key"])
    key_lengths = keys.lengths // rank_bytes
    lcp = np.pad(adjacent_prefix_lengths(keys) // rank_bytes, 1)
    prev_lcp, next_lcp = lcp[:-1], lcp[1:]
    prev_matches = np.flatnonzero((prev_lcp > 0) & (prev_lcp >= next_lcp))
    next_matches = np.flatnonzero(
        (next_lcp > 0) & (next_lcp >= prev_lcp) & (prev_lcp < key_lengths)
    )
    rows = np.append(prev_matches, next_matches)
    neighbours = np.append(prev_matches - 1, next_matches + 1)
    n_shared = np.append(prev_lcp[prev_matches], next_lcp[next_matches])
    mismatch_bytes = keys.lanes()[keys.offsets[neighbours] + n_shared * rank_bytes]
    mismatch_ranks = (mismatch_bytes.byteswap() >> 8 * (8 - rank_bytes)).view(np.int64)
    return pa.record_batch(
        {
            "shard": suffixes["shard"].take(rows),
            "start": suffixes["start"].take(rows),
            "shared": n_shared.astype(np.int32),
            "other": pa.array(
                mismatch_ranks,
                mask=n_shared == np.minimum(key_lengths[rows], key_lengths[neighbours]),
            ),
            "key": pa.nulls(len(rows), pa.binary()),
        }
    )


def _join_mismatch_phrases(matches: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Look up each neighbour's first mismatching phrase, once per shard that needs it.

    A null join key would cause skew, so matches that need no lookup are salted: they are grouped
    by block within the shard, each under a negative rank that matches no dictionary row.
    """
    block_hash = xxhash64("shard", shiftright("start", _BLOCK_BITS))
    join_key = coalesce("other", -1 - shiftrightunsigned(block_hash, 1)).alias("rank")
    match_list = collect_list(struct("start", "shared")).alias("matches")
    return (
        matches.groupBy("shard", join_key)
        .agg(match_list)
        .join(dictionary, "rank", "left")
        .drop("rank")
    )


@dataclass(frozen=True)
class _Parser:
    """Byte-level steps of the algorithm. All positions are relative to the start of a shard."""

    min_length: int

    @property
    def spacing(self) -> int:
        """The average distance between triggers."""
        return max(self.min_length // _PHRASES_PER_MIN_MATCH, 4)

    def parse(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start and end of every phrase, and whether it is the last in its text."""
        triggers = self._triggers(texts)
        text_ends = texts.offsets[find_group_ids(texts.offsets, triggers) + 1]
        is_start = np.zeros(len(texts.data) + 1, bool)
        is_start[triggers[triggers + TRIGGER_BYTES < text_ends]] = True
        is_start[texts.offsets] = True
        bounds = np.flatnonzero(is_start)
        is_last = np.isin(bounds[1:], texts.offsets, kind="table")
        return bounds[:-1], bounds[1:] + TRIGGER_BYTES * ~is_last, is_last

    def _triggers(self, texts: Texts) -> np.ndarray:
        """Find trigger offsets, skipping periodic runs ("-----") where every byte could match."""
        trigger_batches = [np.zeros(0, np.int64)]
        for start in range(0, len(texts.data), _HASH_BATCH_SIZE):
            block = texts.data[start : start + _HASH_BATCH_SIZE + TRIGGER_BYTES - 1]
            hashes = rolling_hashes(block.astype(np.uint32), TRIGGER_BYTES) * (
                GOLDEN_GAMMA >> 32
            )
            trigger_batches.append(
                start + np.flatnonzero(hashes < (1 << 32) // self.spacing)
            )
        triggers = np.concatenate(trigger_batches)
        lanes = texts.lanes()
        prefixes = lanes[triggers]
        is_periodic = [
            lanes[triggers + period] == prefixes
            for period in range(5, TRIGGER_BYTES - 7)
        ]
        return triggers[~np.any(is_periodic, axis=0)]

    def _counted(
        self, texts: Texts, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Hash every phrase, followed by every `min_length` window that fits inside a phrase."""
        is_long = ends - starts >= self.min_length
        long_phrases = texts.pieces(starts[is_long], ends[is_long])
        window_hashes = rolling_hashes(
            long_phrases.data.astype(np.uint64), self.min_length
        )
        window_starts = concat_ranges(
            long_phrases.offsets[:-1], long_phrases.lengths - self.min_length + 1
        )
        return np.append(texts.hashes(starts, ends), mix(window_hashes[window_starts]))

    def count_phrases(self, docs: pa.Table) -> ShardRequests:
        texts = Texts.of(docs["text"])
        keys, counts = np.unique(
            self._counted(texts, *self.parse(texts)[:2]), return_counts=True
        )
        return ShardRequests(keys, np.minimum(counts, 2))

    def used_phrases(self, docs: pa.Table, is_repeated: np.ndarray) -> pa.Table:
        """Return the candidate phrases: those that a repeat can start in or extend into.

        Each occurrence records the bytes available to a repeat from its start (`room`) and the
        number of subsequent phrases in that range (`follow`).
        """
        texts = Texts.of(docs["text"])
        starts, ends, is_last = self.parse(texts)
        _, key_indices = np.unique(
            self._counted(texts, starts, ends), return_inverse=True
        )
        is_barrier = ~is_repeated[key_indices[: len(starts)]] | is_last
        next_barriers = np.flatnonzero(is_barrier)[np.cumsum(is_barrier) - is_last]
        max_ends = np.minimum(
            ends[next_barriers], ends - TRIGGER_BYTES - 1 + self.min_length
        )
        n_following = (
            np.searchsorted(starts, max_ends - TRIGGER_BYTES)
            - 1
            - np.arange(len(starts))
        )
        can_start_repeat = max_ends - starts >= self.min_length
        is_reachable = starts + TRIGGER_BYTES < np.maximum.accumulate(
            max_ends * can_start_repeat
        )

        is_short_candidate = is_reachable & (ends - starts < self.min_length)
        long_spans = self._repeated_parts(
            starts, ends, key_indices[len(starts) :], is_repeated
        )
        span_starts = np.append(starts[is_short_candidate], long_spans[0])
        span_ends = np.append(ends[is_short_candidate], long_spans[1])
        phrase_indices = find_group_ids(starts, span_starts)
        at_phrase_end = span_ends == ends[phrase_indices]
        available_bytes = (
            np.where(at_phrase_end, max_ends[phrase_indices], span_ends) - span_starts
        )
        fields = [
            span_starts,
            span_ends - span_starts,
            available_bytes,
            n_following[phrase_indices] * at_phrase_end,
        ]

        phrases = (
            texts.reversed_pieces(span_starts, span_ends).to_arrow().dictionary_encode()
        )
        order = np.argsort(phrases.indices.to_numpy(), kind="stable")
        occurrences = pa.StructArray.from_arrays(
            np.array(fields, np.int32)[:, order], _OCCURRENCE_COLUMNS
        )
        return pa.table(
            {
                "shard": pa.repeat(docs["shard"][0], len(phrases.dictionary)),
                "backwards": phrases.dictionary,
                "places": build_list_array(
                    lengths_to_offsets(np.bincount(phrases.indices.to_numpy())),
                    occurrences,
                ),
            }
        )

    def _repeated_parts(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        window_ids: np.ndarray,
        is_repeated: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Reduce long phrases to their first and last windows and their runs of repeated windows.

        Long phrases usually consist of one repeated word. After a window has occurred twice in the
        shard, later occurrences are only retained as needed to cover the same bytes.
        """
        counts = np.maximum(ends - starts - self.min_length + 1, 0)
        positions = concat_ranges(starts, counts)
        phrase_indices = lengths_to_group_ids(counts)
        order = np.argsort(window_ids, kind="stable")
        seen_twice = np.zeros(len(positions) + 2, bool)
        seen_twice[order[2:] + 1] = window_ids[order[2:]] == window_ids[order[:-2]]
        is_redundant = (
            seen_twice[:-2]
            & seen_twice[1:-1]
            & seen_twice[2:]
            & (positions % self.min_length > 0)
        )
        is_boundary = (positions == starts[phrase_indices]) | (
            positions + self.min_length == ends[phrase_indices]
        )
        selected = positions[is_boundary | (is_repeated[window_ids] & ~is_redundant)]
        run_starts, run_ends = merge_spans(selected, selected + 1, starts)
        return run_starts, run_ends - 1 + self.min_length

    def left_maximal_suffixes(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the suffixes at which a repeat can start, given phrases sorted by reversed bytes.

        Every suffix of at least `min_length` bytes is included, truncated to that length.
        """
        for batch in batches:
            reversed_phrases = Texts.of(batch["backwards"])
            rows, lengths = self._parting_lengths(reversed_phrases)
            suffix_offsets = reversed_phrases.lengths[rows] - lengths
            long_rows = np.flatnonzero(reversed_phrases.lengths >= self.min_length)
            counts = reversed_phrases.lengths[long_rows] - self.min_length + 1
            rows = np.concatenate([rows, np.repeat(long_rows, counts)])
            suffix_offsets = np.concatenate([suffix_offsets, concat_ranges(0, counts)])
            ends = reversed_phrases.offsets[rows + 1] - suffix_offsets
            starts = np.maximum(reversed_phrases.offsets[rows], ends - self.min_length)
            for chunk in split_by_weight(ends - starts, _BATCH_BYTES):
                key_columns = {
                    name: batch[name].take(rows[chunk]) for name in _PHRASE_KEY
                }
                suffixes = reversed_phrases.reversed_pieces(
                    starts[chunk], ends[chunk]
                ).to_arrow()
                yield pa.record_batch(
                    {**key_columns, "suffix": suffixes, "skip": suffix_offsets[chunk]}
                )

    def _parting_lengths(
        self, reversed_phrases: Texts
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows and lengths of left-maximal suffixes shorter than `min_length`. Each is
        either a whole phrase or its longest common suffix with some other phrase.

        Suffixes shared with the batch's first or last phrase are included too, since they may
        diverge in another batch.
        """
        phrase_lengths = reversed_phrases.lengths
        lcp = adjacent_prefix_lengths(reversed_phrases)
        rows = [np.flatnonzero(phrase_lengths < self.min_length)]
        lengths = [phrase_lengths[rows[0]]]
        prev_lcp = np.append(0, lcp)
        last_row = len(phrase_lengths) - 1
        max_depths = np.maximum(prev_lcp, np.append(lcp, 0))
        max_depths[[0, last_row]] = phrase_lengths[[0, last_row]]
        active = np.arange(len(phrase_lengths))
        for depth in range(
            TRIGGER_BYTES + 1, min(self.min_length, max_depths.max() + 1)
        ):
            active = active[max_depths[active] >= depth]
            group_ids = np.cumsum(prev_lcp[active] < depth)
            is_branching = np.zeros(len(active) + 1, bool)
            is_branching[
                group_ids[
                    (prev_lcp[active] == depth) | (active == 0) | (active == last_row)
                ]
            ] = True
            rows.append(
                active[is_branching[group_ids] & (phrase_lengths[active] > depth)]
            )
            lengths.append(np.full(len(rows[-1]), depth))
        return np.concatenate(rows), np.concatenate(lengths)

    def sort_keys(
        self, occurrences: pa.Table, rank_bytes: int
    ) -> Iterator[pa.RecordBatch]:
        """Encode each suffix in a shard as its rank plus the next phrases' ranks, big-endian."""
        ordered = occurrences.sort_by([("start", "ascending"), ("skip", "ascending")])
        ranks, suffix_offsets, starts, lengths, available_bytes, n_following = (
            ordered[name].to_numpy() for name in ["rank", "skip", *_OCCURRENCE_COLUMNS]
        )
        phrase_rows = np.flatnonzero(suffix_offsets == 0)
        phrase_indices = np.cumsum(suffix_offsets == 0) - 1
        key_lengths = 1 + n_following * (lengths - suffix_offsets <= self.min_length)
        candidate_rows = np.flatnonzero(
            available_bytes - suffix_offsets >= self.min_length
        )
        encoded_ranks = (
            ranks.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - rank_bytes :]
        )
        for chunk in split_by_weight(key_lengths[candidate_rows], _RANK_BATCH_SIZE):
            rows = candidate_rows[chunk]
            rank_rows = phrase_rows[
                concat_ranges(phrase_indices[rows], key_lengths[rows])
            ]
            offsets = lengths_to_offsets(key_lengths[rows])
            rank_rows[offsets[:-1]] = rows
            yield pa.record_batch(
                {
                    "key": Texts(
                        encoded_ranks[rank_rows].ravel(), offsets * rank_bytes
                    ).to_arrow(),
                    "shard": pa.repeat(ordered["shard"][0], len(rows)),
                    "start": starts[rows] + suffix_offsets[rows],
                }
            )

    def cut(self, docs: pa.Table, matches: pa.Table) -> pa.Table:
        """Convert phrase matches to byte spans and remove those of at least `min_length` bytes."""
        texts = Texts.of(docs["text"])
        mismatches = Texts.of(matches["suffix"])
        phrase_starts, phrase_ends, _ = self.parse(texts)
        match_lists = matches["matches"].combine_chunks()
        starts, n_shared = (
            field.to_numpy() for field in match_lists.flatten().flatten()
        )
        mismatch_rows = pc.list_parent_indices(match_lists).to_numpy()

        last_shared = find_group_ids(phrase_starts, starts) + n_shared - 1
        max_ends = np.maximum(phrase_starts[last_shared], starts) + self.min_length
        ends = np.minimum(phrase_ends[last_shared], max_ends)
        to_extend = np.flatnonzero(mismatches.lengths[mismatch_rows] > 0)
        next_phrases = last_shared[to_extend] + 1
        mismatch_rows = mismatch_rows[to_extend]
        max_lengths = np.minimum(
            phrase_ends[next_phrases] - phrase_starts[next_phrases],
            mismatches.lengths[mismatch_rows],
        )
        lcp = common_prefix_lengths(
            texts,
            phrase_starts[next_phrases],
            mismatches,
            mismatches.offsets[mismatch_rows],
            max_lengths,
        )
        ends[to_extend] = phrase_starts[next_phrases] + lcp

        meets_min_length = ends - starts >= self.min_length
        starts, ends = merge_spans(
            starts[meets_min_length], ends[meets_min_length], texts.offsets
        )
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "n_bytes": texts.lengths,
                "removed": build_span_array(starts, ends, texts.offsets),
                "kept": texts.without(starts, ends).to_arrow(),
            }
        )
