"""An exact Jaccard self-join on word shingles, with adaptive prefix filtering.

Based on Wang, Li and Feng, "Can we beat the prefix filtering?" (2012). With shingles ordered by
ascending frequency, two similar sets share a shingle in their prefixes. If both prefixes are
extended by `l - 1`, they share `l`. Each document uses the `l` with the lowest estimated cost:
longer prefixes scan more postings, but leave fewer candidates to verify.

1. Compute the document frequency of every shingle. Most documents have only unique shingles in
   their prefix and are pruned. Identical sets are deduplicated to one representative.
2. Partition the remaining sets into size-bounded blocks, keyed by the prefix shingle that occurs
   in the most prefixes. A tile is a pair of blocks with enough prefix shingles in common, or a
   block paired with itself.
3. Within each tile, count shared prefix shingles and verify the pairs that have enough. Every pair
   belongs to only one tile. A tile emits a spanning forest and link counts, never all pairs.
4. Merge the forests into connected components.

A hot group of near-duplicates spans many blocks and would need a quadratic number of tiles. To
avoid this, one pass first extracts a cluster (`family`) from it: the members close enough to the
centroid that any two are guaranteed to be linked or, if link counts are not needed, all members
connected through a tree of tiles. A cluster gets dedicated blocks, which are compared with other
blocks but not with each other.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from hashlib import blake2b
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tripmill.llm.arrays import (
    changes,
    lengths_to_group_ids,
    mix,
    lengths_to_offsets,
    split_by_weight,
    concat_ranges,
    rolling_hashes,
)
from tripmill.llm.components import connected_components
from tripmill.llm.shards import KeyGroups, ExchangeSpec, ShardRequests, Shards
from tripmill.llm.texts import Texts
from tripmill.plans.joins import join_group_aggregates, join_salted
from tripmill.plans.lineage import MaterializedTable, Workspace, materialize, workspace

BLOCK_DOCUMENTS = 256
BLOCK_SHINGLES = 1 << 19
CROWD_BLOCKS = 4
MOST_MATCHES = 8

_FAN_OUT = 64
_BYTES_PER_WORD = 5
_WORDS_AT_ONCE = 1 << 20
_SETS = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_rows": pa.int64(),
        "n_shingles": pa.int64(),
        "set_id": pa.binary(),
        "matches": pa.int32(),
        "prefix": pa.list_(pa.int64()),
        "tokens": pa.binary(),
    }
)


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
) -> DataFrame:
    """Link the documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer than
    `shingle_words` words is a single shingle. The threshold is inclusive and is interpreted as an
    exact decimal. Shingles are compared by a 64-bit hash.

    Returns one row per `doc_id`: `n_shingles`, `component_id` (the smallest id in its connected
    component), `n_links` (the number of directly linked documents) and `n_rows`. A null or blank
    text has no links. Rows with the same id are counted in `n_rows` and represented by the text
    that sorts first. Rows with a null id are dropped, other columns are ignored, and an empty
    table returns no rows.

    A group of near-duplicates is processed in linear time if each differs from their common text
    by at most half of what the threshold allows. With `count_links=False`, `n_links` is omitted and
    linear time only requires that they are linked. The other columns are the same either way.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word, and the threshold must be above 0 and at most 1"
        )
    rule = _Similarity(shingle_words, Fraction(threshold).limit_denominator(10**6))
    shards = Shards.of(docs)
    exchange_spec = ExchangeSpec(np.uint32, np.uint32, _sum_document_frequencies)
    frequencies = shards.ask(
        rule.count_shingles, exchange_spec, shards.n_bytes // _BYTES_PER_WORD
    )
    with workspace(docs.sparkSession) as ws:
        sets = ws.materialize(
            frequencies.apply(rule.choose_prefixes, from_arrow_schema(_SETS))
        )
        distinct_sets = ws.materialize(
            sets.where(col("set_id").isNotNull())
            .groupBy("set_id")
            .agg(F.min("doc_id").alias("node"), count("*").alias("copies"))
        )
        members = sets.withColumnRenamed("doc_id", "node").join(
            distinct_sets.drop("set_id"), "node"
        )
        forests = _build_spanning_forests(members, rule, count_links, ws)
        components = connected_components(forests.select("node", "other"), ws)
        results = _build_document_results(sets, distinct_sets, forests, components, ws)
        return materialize(results if count_links else results.drop("n_links"))


def _sum_document_frequencies(counts: np.ndarray, groups: KeyGroups) -> np.ndarray:
    return np.minimum(groups.total(np.add, counts), np.iinfo(np.uint32).max)


def _build_spanning_forests(
    members: DataFrame, rule: "_Similarity", count_links: bool, ws: Workspace
) -> DataFrame:
    """Return (`node`, `other`) edges spanning every component, with `links` counts for `node`."""
    postings = members.select(
        "node", _shingle_set_weight(), "matches", explode("prefix").alias("token")
    )
    token_counts = ws.materialize(
        postings.groupBy("token").count().where(col("count") > 1)
    )
    shared_postings = ws.materialize(
        join_salted(postings, token_counts, ["token"], counts=token_counts)
    )
    blocking_key = F.max(struct("count", "token"))["token"].alias("lead")
    null_cluster_columns = (
        lit(None).cast("long").alias(name) for name in ("family", "links")
    )
    assignments = _assign_blocks(
        shared_postings.groupBy("node", "load").agg(
            blocking_key, *null_cluster_columns
        ),
        ws,
    )

    if assignments.measures["crowded"]:
        hot_groups = ws.materialize(_find_hot_groups(shared_postings, assignments.rows))
        if count_links:
            clusters = _cluster_by_centroid(members, hot_groups, rule)
        else:
            clusters = _cluster_by_block_tree(members, hot_groups, rule, ws)
        assignments = _assign_blocks(
            _assign_large_clusters(members, assignments.rows, clusters, ws), ws
        )
    node_blocks = assignments.rows.select("node", "block", "family")
    tiles = _find_candidate_block_pairs(shared_postings.join(node_blocks, "node"), ws)
    cluster_edges = assignments.rows.where(isnotnull("family")).select(
        "node", "family", "links"
    )
    return ws.materialize(
        _link_tiles(members, node_blocks, tiles, rule).union(cluster_edges)
    )


def _shingle_set_weight() -> Column:
    """Return the block capacity that a shingle set consumes."""
    return greatest("n_shingles", lit(BLOCK_SHINGLES // BLOCK_DOCUMENTS)).alias("load")


def _block_id(block_index: Column, key_column: str = "lead") -> Column:
    return xxhash64(key_column, block_index.cast("long"))


def _is_hot_group() -> Column:
    return col("blocks") > CROWD_BLOCKS


def _assign_blocks(nodes: DataFrame, ws: Workspace) -> MaterializedTable:
    """Hash each node to a `block`, sizing the block count by the load per blocking key (`lead`)."""
    nodes = ws.materialize(nodes)
    n_blocks = ceil(F.sum("load") / BLOCK_SHINGLES).alias("blocks")
    key_stats = ws.materialize(
        nodes.groupBy("lead").agg(count("*").alias("count"), n_blocks)
    )
    assignments = (
        join_salted(nodes, key_stats, ["lead"], counts=key_stats)
        .select(
            *nodes.columns, "blocks", pmod(xxhash64("node"), "blocks").alias("number")
        )
        .withColumn("block", _block_id(col("number")))
    )
    return ws.store(assignments, crowded=count_if(_is_hot_group()))


def _find_hot_groups(postings: DataFrame, placed: DataFrame) -> DataFrame:
    """Return the nodes in hot groups, each with the blocking key of its parent group (`chief`).

    The parent is the largest hot group that has the node's blocking key in a prefix. This merges
    near-duplicates that formed a separate group because they lack the others' blocking key.
    """
    hot_groups = placed.where(_is_hot_group())
    parent_keys = (
        postings.join(
            hot_groups.select("node", struct("blocks", "lead").alias("crowd")), "node"
        )
        .groupBy(col("token").alias("lead"))
        .agg(F.max("crowd")["lead"].alias("chief"))
    )
    return join_group_aggregates(hot_groups, parent_keys, ["lead"])


def _cluster_by_centroid(
    members: DataFrame, hot_groups: DataFrame, rule: "_Similarity"
) -> DataFrame:
    """Assign nodes to clusters (`kin`) that are cliques, without any pairwise comparison."""
    sets = members.select("node", "n_shingles", "tokens").join(hot_groups, "node")
    first_blocks = sets.where(col("number") == 0).groupBy("lead")
    centroids = first_blocks.applyInArrow(
        _compute_centroid, "crowd long, centre binary"
    )
    blocks = hot_groups.select("block", "chief").distinct().toDF("wanted_by", "crowd")
    block_centroids = join_group_aggregates(blocks, centroids, ["crowd"])
    cogrouped = sets.groupBy("block").cogroup(block_centroids.groupBy("wanted_by"))
    return cogrouped.applyInArrow(
        lambda block, centroid: rule.near(block, centroid), "node long, kin long"
    )


def _compute_centroid(block: pa.Table) -> pa.Table:
    """Return the shingles present in more than half of a block's members."""
    tokens, counts = np.unique(
        Texts.of(block["tokens"]).data.view(np.uint64), return_counts=True
    )
    majority_tokens = tokens[2 * counts > len(block)]
    return pa.table({"crowd": block["lead"][:1], "centre": [majority_tokens.tobytes()]})


def _cluster_by_block_tree(
    members: DataFrame, hot_groups: DataFrame, rule: "_Similarity", ws: Workspace
) -> DataFrame:
    """Assign nodes to connected clusters (`kin`), comparing each block only with its parent."""
    block_index = col("number")
    parent = when(block_index > 0, _block_id(block_index / _FAN_OUT)).otherwise(
        _block_id(block_index, "chief")
    )
    tree = hot_groups.select(parent.alias("low"), col("block").alias("high")).distinct()
    edges = _link_tiles(members, hot_groups, tree, rule).select("node", "other")
    return connected_components(edges, ws).toDF("node", "kin")


def _assign_large_clusters(
    members: DataFrame, placed: DataFrame, kin: DataFrame, ws: Workspace
) -> DataFrame:
    """Return all nodes, using `family` as the blocking key (`lead`) of those in large clusters.

    A cluster is large if it exceeds one block, and `family` is its smallest node. A node's `links`
    is the number of documents represented by the other nodes in its cluster.
    """
    kin = ws.materialize(
        kin.join(members.select("node", "copies", _shingle_set_weight()), "node")
    )
    large_clusters = (
        kin.groupBy("kin")
        .agg(
            F.min("node").alias("family"),
            count("*").alias("nodes"),
            F.sum("copies").alias("documents"),
            (F.sum("load") > BLOCK_SHINGLES).alias("is_large"),
        )
        .where("is_large")
    )
    link_count = (col("documents") - col("copies")).alias("links")
    memberships = join_group_aggregates(kin, large_clusters, ["kin"], "nodes").select(
        "node", "family", link_count
    )
    nodes = placed.select("node", "load", "lead").join(memberships, "node", "left")
    return nodes.withColumn("lead", coalesce("family", "lead"))


def _find_candidate_block_pairs(postings: DataFrame, ws: Workspace) -> DataFrame:
    """Return the (`low`, `high`) block pairs whose prefix overlap meets a member's requirement.

    Blocks of the same cluster are never paired, even in intermediate join results. Skewed shingles
    are salted across tasks according to the number of pairs they generate.
    """
    min_matches = F.min("matches").alias("need")
    block_postings = ws.materialize(
        postings.groupBy("token", "block", "family").agg(min_matches)
    )
    low_postings = block_postings.toDF("token", "low", "low_family", "low_need")
    high_postings = block_postings.toDF("token", "high", "family", "high_need")
    in_cluster = isnotnull("family")

    pair_counts = block_postings.groupBy("token").agg(
        (count_if(~in_cluster) * count("*")).alias("count")
    )
    pairs = join_salted(
        high_postings,
        low_postings.where(isnull("low_family")),
        ["token"],
        counts=pair_counts,
    )
    cross_cluster_pairs = (
        low_postings.join(
            high_postings.where(in_cluster).select("token", "family").distinct(),
            "token",
        )
        .where(col("low_family") < col("family"))
        .join(high_postings, ["token", "family"])
    )
    return (
        pairs.where(in_cluster | (col("low") <= col("high")))
        .unionByName(cross_cluster_pairs)
        .groupBy("low", "high")
        .agg((count("*") >= F.min(least("low_need", "high_need"))).alias("enough"))
        .where("enough")
        .drop("enough")
    )


def _link_tiles(
    members: DataFrame, placed: DataFrame, tiles: DataFrame, rule: "_Similarity"
) -> DataFrame:
    """Build each tile's spanning forest. Its one or two blocks reach a task as adjacent rows."""
    tile_blocks = tiles.withColumn(
        "block", explode(array_distinct(array("low", "high")))
    )
    n_prefix = F.size("prefix").alias("n_prefix")
    member = struct(
        "node", "copies", "n_shingles", "matches", n_prefix, "tokens"
    ).alias("member")
    blocks = members.select("node", member).join(placed, "node").groupBy("block")
    tile_members = tile_blocks.join(
        blocks.agg(collect_list("member").alias("members")), "block"
    )
    sorted_tiles = tile_members.repartition("low", "high").sortWithinPartitions(
        "low", "high"
    )
    return sorted_tiles.mapInArrow(rule.link, "node long, other long, links long")


def _build_document_results(
    sets: DataFrame,
    distinct_sets: DataFrame,
    forests: DataFrame,
    components: DataFrame,
    ws: Workspace,
) -> DataFrame:
    link_counts = forests.groupBy("node").agg(F.sum("links").alias("links"))
    set_results = ws.materialize(
        distinct_sets.join(link_counts, "node", "left")
        .join(components, "node", "left")
        .select(
            "set_id",
            col("copies").alias("count"),
            coalesce("component_id", "node").alias("component_id"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )
    docs = sets.drop("prefix", "tokens")
    has_set_id = col("set_id").isNotNull()
    singleton_columns = {"component_id": col("doc_id"), "n_links": lit(0)}
    pruned_docs = docs.where(~has_set_id).withColumns(singleton_columns)
    candidate_docs = join_salted(
        docs.where(has_set_id), set_results, ["set_id"], counts=set_results
    )
    columns = "doc_id", "n_shingles", "component_id", "n_links", "n_rows"
    return candidate_docs.select(*columns).union(pruned_docs.select(*columns))


@dataclass(frozen=True)
class _Block:
    """The members of a block. `tokens` holds each member's prefix, then the rest of its set."""

    nodes: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    matches: np.ndarray
    tokens: np.ndarray
    owners: np.ndarray
    in_prefix: np.ndarray

    @classmethod
    def of(cls, members: list[dict]) -> "_Block":
        get_numeric_fields = itemgetter(
            "node", "copies", "n_shingles", "matches", "n_prefix"
        )
        *fields, n_prefix = np.array(list(map(get_numeric_fields, members))).T
        lengths = np.array([len(member["tokens"]) // 8 for member in members])
        tokens = np.frombuffer(
            b"".join(member["tokens"] for member in members), np.uint64
        )
        member_indices = lengths_to_group_ids(lengths)
        return cls(
            *fields,
            tokens,
            member_indices,
            concat_ranges(0, lengths) < n_prefix[member_indices]
        )

    def bit_sets(
        self, columns: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode each member's prefix and full set as bitsets, given each token's bit position."""
        cells = self.owners * width + (columns >> 6)
        bits = 1 << (columns & 63).astype(np.uint64)
        prefixes, sets = np.zeros((2, len(self.nodes) * width), np.uint64)
        np.add.at(prefixes, cells[self.in_prefix], bits[self.in_prefix])
        np.add.at(sets, cells, bits)
        return prefixes.reshape(-1, width), sets.reshape(-1, width)


def _count_overlaps(
    left: np.ndarray, right: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    """Return the intersection size for each pair of `left` and `right` bitsets."""
    in_both = left.any(axis=0) & right.any(axis=0)
    left = left[:, in_both]
    right = right[:, in_both]
    counts = np.zeros(len(pairs), np.int64)
    for batch in split_by_weight(np.full(len(pairs), left.shape[1]), _WORDS_AT_ONCE):
        counts[batch] = np.bitwise_count(
            left[pairs[batch, 0]] & right[pairs[batch, 1]]
        ).sum(axis=1)
    return counts


def _find_component_roots(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's component. Edges must be given in both directions."""
    roots = np.arange(size)
    while not np.array_equal(roots[src], roots[dst]):
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    return roots


@dataclass(frozen=True)
class _Similarity:
    """The similarity parameters, and the executor-side steps that depend on them."""

    shingle_words: int
    threshold: Fraction

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap that a set of each size needs to reach the threshold."""
        return -(-sizes * self.threshold.numerator // self.threshold.denominator)

    def shingle_sets(self, docs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct shingles of each id's first row, and the row offsets."""
        texts = Texts.of(docs["text"].filter(changes(docs["doc_id"].to_numpy())))
        words = texts.lower().words()
        hashes = words.hashes()
        widths = np.minimum(words.counts, self.shingle_words)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        offsets = lengths_to_offsets(counts)
        shingles = np.empty(offsets[-1], np.uint64)
        window_hashes = rolling_hashes(hashes, self.shingle_words)
        is_full_width = np.repeat(widths == self.shingle_words, counts)
        shingles[is_full_width] = window_hashes[words.window_starts(self.shingle_words)]
        for width in range(1, self.shingle_words):
            short_docs = np.flatnonzero(widths == width)
            short_doc_hashes = hashes[
                concat_ranges(words.offsets[short_docs], widths[short_docs])
            ]
            shingles[offsets[short_docs]] = rolling_hashes(short_doc_hashes, width)[
                ::width
            ]

        shingles = mix(shingles)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_new = changes(shingles)
        is_new[offsets[:-1][counts > 0]] = True
        return shingles[is_new], lengths_to_offsets(is_new)[offsets]

    def count_shingles(self, docs: pa.Table) -> ShardRequests:
        return ShardRequests(*np.unique(self.shingle_sets(docs)[0], return_counts=True))

    def choose_prefixes(self, docs: pa.Table, frequencies: np.ndarray) -> pa.Table:
        """Return one row per document, with its prefix and shared shingles if it may have a match.

        Shingles unique to a document sort first. They count toward the prefix length, but can be
        omitted from the output.
        """
        shingles, offsets = self.shingle_sets(docs)
        frequencies = frequencies[np.unique(shingles, return_inverse=True)[1]]
        sizes = np.diff(offsets)
        n_unshared = np.diff(lengths_to_offsets(frequencies == 1)[offsets])
        doc_ids, n_rows = np.unique(docs["doc_id"].to_numpy(), return_counts=True)
        doc_stats = zip(doc_ids.tolist(), n_rows.tolist(), sizes.tolist())
        rows = [dict(zip(("doc_id", "n_rows", "n_shingles"), row)) for row in doc_stats]
        for i in np.flatnonzero(
            (sizes > 0) & (sizes - n_unshared >= self.least_overlap(sizes))
        ):
            doc_slice = slice(offsets[i], offsets[i + 1])
            frequency_order = np.argsort(frequencies[doc_slice], kind="stable")
            tokens = shingles[doc_slice][frequency_order]
            matches, prefix_length = self.cheapest_prefix(
                frequencies[doc_slice][frequency_order] - 1.0
            )
            rows[i] |= {
                "set_id": blake2b(tokens, digest_size=16).digest(),
                "matches": matches,
                "prefix": tokens[n_unshared[i] : prefix_length].view(np.int64),
                "tokens": tokens[n_unshared[i] :].tobytes(),
            }
        return pa.Table.from_pylist(rows, _SETS)

    def cheapest_prefix(self, other_doc_counts: np.ndarray) -> tuple[int, int]:
        """Return the required match count and prefix length with the lowest estimated cost.

        `other_doc_counts` holds the number of other documents containing each shingle. The filter
        cost is the number of entries in the prefix's posting lists. A candidate needs `l` of those,
        so there are at most 1 / `l` as many candidates, and verifying each costs the set size.
        """
        min_overlap = self.least_overlap(len(other_doc_counts))
        matches = np.arange(1, min(MOST_MATCHES, min_overlap) + 1)
        lengths = len(other_doc_counts) - min_overlap + matches
        n_postings = np.cumsum(other_doc_counts[: lengths[-1]])[lengths - 1]
        best = np.argmin(
            n_postings
            + len(other_doc_counts) * np.minimum.accumulate(n_postings / matches)
        )
        return int(matches[best]), int(lengths[best])

    def near(self, sets: pa.Table, centroids: pa.Table) -> pa.Table:
        """Return the nodes close enough to the single centroid that any two of them are linked.

        The intersection of two sets is at least the centroid minus the shingles each is missing,
        and their union is at most the centroid plus their extra shingles. Each set may use half of
        the margin that the threshold allows.
        """
        centroid = Texts.of(centroids["centre"]).data.view(np.uint64)
        tokens = Texts.of(sets["tokens"])
        in_centroid = np.isin(tokens.data.view(np.uint64), centroid)
        overlaps = np.diff(lengths_to_offsets(in_centroid)[tokens.offsets // 8])
        n_missing = len(centroid) - overlaps
        n_extra = sets["n_shingles"].to_numpy() - overlaps
        is_near = len(centroid) - 2 * n_missing >= self.least_overlap(
            len(centroid) + 2 * n_extra
        )
        return pa.table({"node": sets["node"], "kin": sets["chief"]}).filter(is_near)

    def link(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each tile's linked nodes, with their local root and number of linked documents."""
        rows = (
            batch[i : i + 1].to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        tiles = groupby(rows, itemgetter("low", "high"))
        forests = (
            self._forest(*(_Block.of(row["members"]) for row in tile))
            for _, tile in tiles
        )
        for forest_batch in batched(forests, 1000):
            yield pa.record_batch(
                list(np.hstack(forest_batch)), ["node", "other", "links"]
            )

    def _forest(self, left: _Block, right: _Block | None = None) -> np.ndarray:
        right, right_offset = (left, 0) if right is None else (right, len(left.nodes))
        pairs = self._linked_pairs(left, right) + [0, right_offset]
        nodes = np.append(left.nodes, right.nodes)
        copies = np.append(left.copies, right.copies)
        src, dst = pairs.ravel(), pairs[:, ::-1].ravel()
        link_counts = np.bincount(src, copies[dst], len(nodes)).astype(np.int64)
        return np.stack(
            [nodes, nodes[_find_component_roots(len(nodes), src, dst)], link_counts]
        )[:, link_counts > 0]

    def _linked_pairs(self, left: _Block, right: _Block) -> np.ndarray:
        """Return member index pairs that pass the size filter, prefix filter and Jaccard check."""
        min_sizes = np.minimum.outer(left.sizes, right.sizes)
        size_mask = min_sizes >= self.least_overlap(
            np.maximum.outer(left.sizes, right.sizes)
        )
        pairs = np.argwhere(np.triu(size_mask, 1) if right is left else size_mask)

        tokens = left.tokens if right is left else np.append(left.tokens, right.tokens)
        vocabulary, columns = np.unique(tokens, return_inverse=True)
        width = len(vocabulary) // 64 + 1
        left_prefixes, left_sets = left.bit_sets(columns[: len(left.tokens)], width)
        right_prefixes, right_sets = right.bit_sets(
            columns[-len(right.tokens) :], width
        )

        required_matches = np.minimum(
            left.matches[pairs[:, 0]], right.matches[pairs[:, 1]]
        )
        pairs = pairs[
            _count_overlaps(left_prefixes, right_prefixes, pairs) >= required_matches
        ]
        overlaps = _count_overlaps(left_sets, right_sets, pairs)
        union_sizes = left.sizes[pairs[:, 0]] + right.sizes[pairs[:, 1]] - overlaps
        return pairs[overlaps >= self.least_overlap(union_sizes)]
