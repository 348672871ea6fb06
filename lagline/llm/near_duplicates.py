"""Cluster near-duplicate documents with a Jaccard similarity self-join on word shingles.

1. Collapse documents with identical shingle sets into one node.
2. Generate candidate pairs with Chosen Path LSH over the node signatures.
3. Verify candidates against their full shingle sets, in tiles of bounded size. Each tile returns
   per-node link counts and a spanning forest rather than the pairs themselves. The core of a very large
   ball (group of candidates) skips tiling: its members' overlap with a common set proves it is a clique.
4. Merge the forests into connected components.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagline.functions.basic import alias_columns, hash_prefixed_keys
from lagline.llm.batches import (
    BATCH_BYTES,
    sizes_to_offsets,
    slice_by_bytes,
    lists_from_offsets,
    map_texts,
    concat_ranges,
)
from lagline.llm.bloom import bloom_prefilter
from lagline.llm.chosen_path import (
    SIGNATURE_SIZE,
    SKETCH_TYPE,
    ChosenPathLSH,
    signature,
    build_sketches,
)
from lagline.llm.components import connected_components
from lagline.llm.documents import (
    doc_id,
    row_key,
    sanitized_text,
    with_findings,
    exclude_documents,
)
from lagline.llm.words import WordBatch, rolling_hashes
from lagline.session import passing_tables, scratch_table, create_small_df

# A tile compares two blocks, each with about this many shingles and at most about a thousand nodes.
BLOCK_SHINGLES = 1 << 19
_NODES_PER_BLOCK = 1024
_MAX_MATRIX_CELLS = 1 << 22

# For balls with at least _LARGE_BALL_BLOCKS blocks, finding the core is cheaper than verifying every tile.
# About _VOTERS members are sampled to choose the common shingle set by majority vote.
_LARGE_BALL_BLOCKS, _VOTERS = 8, 16

_LINK_RESULT_SCHEMA = "node bigint, links bigint, root bigint"

CheckpointFn = Callable[[DataFrame], DataFrame]


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's `width`-word shingles.

    A text with fewer than `width` words yields one shingle of all its words. A text with no words is hashed whole.
    """
    words = WordBatch(texts)
    offsets = sizes_to_offsets(np.maximum(words.counts, width))
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    for i in np.flatnonzero(words.counts == 0):
        padded[offsets[i]] = xxhash.xxh3_64_intdigest(texts[i].as_py().encode())
    hashes = rolling_hashes(padded, width)
    sorted_hashes = (
        np.sort(hashes[start : stop - width + 1]) for start, stop in pairwise(offsets)
    )
    return [
        values[np.append(True, values[1:] != values[:-1])] for values in sorted_hashes
    ]


def cluster_by_jaccard(
    docs: DataFrame,
    shingle_words: int = 5,
    paths: ChosenPathLSH = ChosenPathLSH(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return `key`, `doc_id`, `class_id`, `n_links` and `is_first` (true once per cluster) for each document.

    Two rows are linked if the Jaccard similarity of their `shingle_sets` is at least `paths.threshold`.
    There are no false positives, and each link is found with probability at least `paths.recall`.
    A cluster is a connected component of the link graph, and `class_id` is its smallest `doc_id`.
    `n_links` is the number of rows that a row links to.

    Null and empty texts are duplicates of each other, and repeated rows are ordinary duplicates. Rows with
    a null id are included but sort last in their cluster; `class_id` is null if the cluster has no other rows.
    """
    with passing_tables(docs.sparkSession) as checkpoint:
        rows = checkpoint(
            _compute_signatures(docs, shingle_words).withColumn(
                "row_no", F.monotonically_increasing_id()
            )
        )
        copies = checkpoint(
            rows.groupBy("fingerprint").agg(
                F.min("row_no").alias("node"), F.count("*").alias("copies")
            )
        )
        nodes = rows.withColumnRenamed("row_no", "node").join(
            copies.drop("fingerprint").hint("shuffle_hash"), "node"
        )
        rank = (
            F.shiftleft("size", 32)
            + F.shiftrightunsigned(F.xxhash64("fingerprint"), 32)
        ).alias("rank")
        payload = F.struct("key", "copies").alias("payload")
        lsh_input = checkpoint(
            nodes.select("node", "size", rank, "signature", "sketch", payload)
        )
        members, ball_pairs = paths.search(lsh_input, checkpoint)
        members, core_links = _with_cores(
            docs, members, shingle_words, paths.threshold, block_shingles, checkpoint
        )
        assignments = checkpoint(
            _assign_tiles(members, ball_pairs, block_shingles, checkpoint)
        )
        verified = checkpoint(
            _check_tiles(docs, assignments, shingle_words, paths.threshold)
        ).union(core_links)
        roots = connected_components(
            verified.filter(F.col("root") < F.col("node")).select("node", "root"),
            checkpoint,
        )
        link_counts = verified.groupBy("node").agg(F.sum("links").alias("links"))

        linked = copies.join(link_counts, "node", "left").join(roots, "node", "left")
        n_links = (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
        linked = linked.select(
            "fingerprint", F.coalesce("root", "node").alias("root"), n_links
        )
        clustered = checkpoint(
            rows.select("row_no", "key", "fingerprint")
            .join(linked, "fingerprint")
            .drop("fingerprint")
        )
        sort_key = F.struct(
            F.col("key.doc_id").isNull(), "key.doc_id", "key.text_hash", "row_no"
        )
        representatives = clustered.groupBy(*hash_prefixed_keys(["root"])).agg(
            F.min(sort_key).alias("first")
        )
        labeled = clustered.join(representatives.select("root", "first"), "root")
        is_first = (F.col("row_no") == F.col("first.row_no")).alias("is_first")
        class_id = F.col("first.doc_id").alias("class_id")
        return scratch_table(
            labeled.select("key", "key.doc_id", class_id, "n_links", is_first)
        )


def drop_near_duplicates(docs: DataFrame, **kwargs) -> DataFrame:
    """Keep the first document of each `cluster_by_jaccard` cluster, with all columns. Repeated rows are kept once."""
    clusters = cluster_by_jaccard(docs, **kwargs)
    duplicates = clusters.filter(~F.col("is_first"))
    repeated_keys = (
        clusters.filter("is_first").select("key").join(duplicates, "key", "left_semi")
    )
    if repeated_keys.isEmpty():
        return exclude_documents(docs, duplicates)
    return exclude_documents(docs, duplicates).union(
        with_findings(docs, repeated_keys, "inner")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def _compute_signatures(docs: DataFrame, width: int) -> DataFrame:
    def hash_batch(texts: pa.Array) -> tuple:
        sets = shingle_sets(texts, width)
        signatures = np.array(list(map(signature, sets)))
        fingerprints = list(map(xxhash.xxh3_128_digest, sets))
        tokens = lists_from_offsets(
            signatures.view(np.int32).ravel(), np.arange(len(sets) + 1) * SIGNATURE_SIZE
        )
        return fingerprints, list(map(len, sets)), tokens, build_sketches(signatures)

    schema = (
        f"fingerprint binary, size bigint, signature array<int>, sketch {SKETCH_TYPE}"
    )
    return map_texts(docs, lambda: hash_batch, schema, row_key())


def _block_count(n_nodes: Column, n_shingles: Column, block_shingles: int) -> Column:
    """Return the fractional number of blocks needed for the given node and shingle counts."""
    return F.least(n_shingles / block_shingles + n_nodes / _NODES_PER_BLOCK, n_nodes)


def _with_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    texts = bloom_prefilter(
        docs.select(doc_id(), "text"), F.col("doc_id"), nodes.select("key.doc_id")
    )
    joined = with_findings(texts, nodes, "inner").dropDuplicates(["node"])
    return joined.select(*nodes.drop("key").columns, "row.text").withColumn(
        "text", sanitized_text()
    )


def _group_shingle_sets(group: pa.Table, width: int) -> list[np.ndarray]:
    texts = group["text"].combine_chunks()
    return [
        shingles
        for chunk in slice_by_bytes(texts, BATCH_BYTES)
        for shingles in shingle_sets(texts[chunk], width)
    ]


def _with_cores(
    docs: DataFrame,
    members: DataFrame,
    width: int,
    threshold: float,
    block_shingles: int,
    checkpoint: CheckpointFn,
) -> tuple[DataFrame, DataFrame]:
    """Return `members` with `in_core`, `core_nodes` and `core_size`, and the intra-core links in the tile output schema.

    For any set C, |x & y| >= |x & C| + |y & C| - |C|, where & is set intersection. The members with
    |x & C| - |C| / 2 >= |x| t / (1 + t) therefore form a clique (the core) at threshold t. To make the
    core large, C is the set of shingles found in a majority of the sampled members.
    """

    def find_core(block: pa.Table) -> pa.Table:
        sample = _group_shingle_sets(block.filter(block["votes"]), width)
        candidates = block.filter(pc.invert(block["votes"]))
        shingles, counts = np.unique(
            np.concatenate([np.empty(0, np.uint64), *sample]), return_counts=True
        )
        common = shingles[2 * counts > len(sample)]
        overlap = np.array(
            [
                np.isin(x, common, assume_unique=True).sum()
                for x in _group_shingle_sets(candidates, width)
            ]
        )
        in_core = (
            overlap - len(common) / 2
            > candidates["size"].to_numpy() * threshold / (1 + threshold) + 1e-6
        )
        return candidates.select(["ball", "node", "size", "copies"]).filter(in_core)

    n_blocks = F.ceil(
        _block_count(F.col("ball_nodes"), F.col("ball_size"), block_shingles)
    )
    large_balls = members.filter(n_blocks >= _LARGE_BALL_BLOCKS)
    defaults = {"in_core": False, "core_nodes": 0, "core_size": 0}
    if not large_balls.count():
        empty_links = create_small_df(docs.sparkSession, [], _LINK_RESULT_SCHEMA)
        return (
            members.withColumns(
                {name: F.lit(value) for name, value in defaults.items()}
            ),
            empty_links,
        )
    texts = checkpoint(
        _with_texts(docs, large_balls.select("*", "payload.*").drop("payload"))
    )
    node_hash = F.xxhash64("node")
    candidates = texts.withColumns(
        {"votes": F.lit(False), "block": F.pmod(node_hash, n_blocks)}
    )
    sample = texts.filter(
        F.pmod(node_hash, F.ceil(F.col("ball_nodes") / _VOTERS)) == 0
    ).withColumn("votes", F.lit(True))
    blocks = candidates.unionByName(
        sample.withColumn("block", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
    )
    schema = "ball bigint, node bigint, size bigint, copies bigint"
    core = checkpoint(blocks.groupBy("ball", "block").applyInArrow(find_core, schema))
    aggregates = {
        "core_nodes": F.count("*"),
        "core_size": F.sum("size"),
        "rows": F.sum("copies"),
        "root": F.min("node"),
    }
    totals = checkpoint(core.groupBy("ball").agg(*alias_columns(aggregates)))
    flagged = members.join(
        core.select("node", F.lit(True).alias("in_core")), "node", "left"
    )
    core_links = core.join(totals, "ball").select(
        "node", (F.col("rows") - F.col("copies")).alias("links"), "root"
    )
    return (
        flagged.join(totals.drop("rows", "root"), "ball", "left").fillna(defaults),
        core_links,
    )


def _assign_tiles(
    members: DataFrame,
    ball_pairs: DataFrame,
    block_shingles: int,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Assign nodes to tiles so that every candidate pair not within a core is compared exactly once.

    In each pair of balls, the larger is the `host` and the smaller is the `guest`. A host's blocks hold
    its core first, then its remaining members, then all its guests. Every pair of these blocks is
    compared, including each block with itself, except for core-core and guest-guest pairs.
    """
    n_nodes, size, core_nodes, core_size = map(
        F.col, ("ball_nodes", "ball_size", "core_nodes", "core_size")
    )
    ball_stats = F.struct(
        _block_count(n_nodes, size, block_shingles).alias("weight"),
        "ball",
        F.ceil(_block_count(core_nodes, core_size, block_shingles)).alias("n_core"),
        F.ceil(
            _block_count(n_nodes - core_nodes, size - core_size, block_shingles)
        ).alias("n_rest"),
    )
    balls = members.select("ball", "ball_nodes", ball_stats.alias("side")).distinct()
    paired = ball_pairs.join(balls, "ball").join(
        balls.toDF("other", "other_nodes", "other_side"), "other"
    )
    comparisons = paired.select(
        F.greatest("side", "other_side").alias("side"),
        F.least("side", "other_side").alias("guest"),
    )
    comparisons = checkpoint(
        comparisons.unionByName(
            balls.filter(n_nodes > 1).select("side"), allowMissingColumns=True
        )
    )
    host = F.col("side.ball").alias("host")
    guest_blocks = F.coalesce(F.ceil(F.sum("guest.weight")), F.lit(0))
    hosts = checkpoint(
        comparisons.groupBy(host, "side.n_core", "side.n_rest").agg(
            guest_blocks.alias("n_guest")
        )
    )
    guests = comparisons.select(host, "guest.ball").dropna().join(hosts, "host")
    ball_hosts = guests.unionByName(hosts.withColumn("ball", F.col("host")))

    node_hash, (n_core, n_rest, n_guest) = F.xxhash64("node"), map(
        F.col, ("n_core", "n_rest", "n_guest")
    )
    is_guest = F.col("ball") != F.col("host")
    in_core = F.col("in_core")
    n_host = n_core + n_rest
    host_block = F.when(in_core, F.pmod(node_hash, n_core)).otherwise(
        n_core + F.pmod(node_hash, n_rest)
    )
    assignment = F.struct(
        "host",
        F.when(is_guest, n_host + F.pmod(node_hash, n_guest))
        .otherwise(host_block)
        .alias("block"),
        F.when(in_core & ~is_guest, n_core).otherwise(0).alias("first_partner"),
        (F.when(is_guest, n_host).otherwise(n_host + n_guest) - 1).alias(
            "last_partner"
        ),
    )
    assigned = (
        members.select("node", "ball", "in_core", "payload.*")
        .join(ball_hosts, "ball")
        .withColumn("seat", assignment)
    )
    assigned = assigned.filter(
        F.col("seat.first_partner") <= F.col("seat.last_partner")
    )
    return assigned.groupBy("key", "node", "copies").agg(
        F.collect_list("seat").alias("seats")
    )


def _check_tiles(
    docs: DataFrame, seats: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Verify the candidate pairs in each tile, given the tile assignments in `seats`.

    Returns one row per tile and linked `node`, with the number of rows it `links` to and the smallest
    node connected to it (`root`).
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("block", "ascending")])
        node, copies, block = (
            tile[name].to_numpy() for name in ("node", "copies", "block")
        )
        low = tile["low"][0].as_py()
        high = tile["high"][0].as_py()
        sets = _group_shingle_sets(tile, width)
        left, right = _find_similar_pairs(
            sets, np.sum(block == low), np.sum(block < high), threshold
        )
        src = np.append(left, right)
        dst = np.append(right, left)
        link_counts = np.bincount(src, copies[dst], len(node)).astype(np.int64)
        result = {
            "node": node,
            "links": link_counts,
            "root": _min_connected_nodes(node, src, dst),
        }
        return pa.table(result).filter(link_counts > 0)

    assigned = _with_texts(docs, seats).select(
        "node", "copies", "text", F.inline("seats")
    )
    assigned = assigned.withColumn(
        "partner", F.explode(F.sequence("first_partner", "last_partner"))
    )
    tile_key = (
        "host",
        F.least("block", "partner").alias("low"),
        F.greatest("block", "partner").alias("high"),
    )
    tiles = assigned.select(*tile_key, "block", "node", "copies", "text").groupBy(
        "host", "low", "high"
    )
    return tiles.applyInArrow(verify_tile, _LINK_RESULT_SCHEMA)


def _find_similar_pairs(
    sets: list[np.ndarray], left_stop: int, right_start: int, threshold: float
) -> tuple:
    """Find similar pairs `i < j` with `i < left_stop` and `j >= right_start` by multiplying incidence matrices."""
    sizes = np.array(list(map(len, sets)))
    shingles = np.concatenate(sets)
    order = shingles.argsort()
    is_new = np.append(True, np.diff(shingles[order]) != 0)
    is_shared = ~(is_new & np.append(is_new[1:], True))
    row = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    column = is_new[is_shared].cumsum() - 1

    overlap = np.zeros((left_stop, len(sets) - right_start))
    n_columns = column.max(initial=-1) + 1
    step = max(_MAX_MATRIX_CELLS // len(sets), 1)
    for start in range(0, n_columns, step):
        chunk = slice(*np.searchsorted(column, [start, start + step]))
        incidence = np.zeros((len(sets), min(step, n_columns - start)), np.float32)
        incidence[row[chunk], column[chunk] - start] = 1
        overlap += incidence[:left_stop] @ incidence[right_start:].T
    left, right = np.nonzero(
        overlap / (sizes[:left_stop, None] + sizes[right_start:] - overlap) >= threshold
    )
    right = right + right_start
    return left[left < right], right[left < right]


def _min_connected_nodes(
    node: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    labels, previous = node.copy(), None
    while not np.array_equal(labels, previous):
        previous = labels.copy()
        np.minimum.at(labels, src, previous[dst])
    return labels
