"""Candidate generation for a Jaccard similarity join using Chosen Path LSH.

Based on Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join", 2018. Each set is
first reduced to a MinHash signature of `SIGNATURE_SIZE` tokens. A run starts with all sets in one bucket
and splits it by sampling `1 / threshold` signature positions: sets with the same token at a sampled
position form a child bucket. On average, a pair at the threshold collides in one child, while less similar
pairs are quickly separated. Small buckets are compared by brute force on compact sketches and large ones
are split recursively. The number of runs is derived from the target recall.

Splitting cannot break up a dense cluster of near duplicates. Each top-level bucket therefore selects two
pivots: its smallest set and a random one. A set is assigned to the ball (the cluster around a pivot) of a
nearby pivot, and a large ball is then collapsed to a single representative. The output is the balls, whose
members are all candidates for each other, and the pairs of balls that may contain further matches.

Per-bucket and per-ball aggregates are grouped by `hash_prefixed_keys`. Joining them back then shuffles both
sides, which adaptive query execution (AQE) requires to split skewed partitions.
"""

import math
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagline.functions.basic import hash_prefixed_keys
from lagline.llm.bloom import bloom_prefilter

SIGNATURE_SIZE = 128

# Sketches keep four bits per token (b-bit MinHash), so distinct tokens differ in the sketch with this probability.
_SKETCH_BITS, _TELLS_APART = 4, 15 / 16
_PLANE_WORDS = SIGNATURE_SIZE // 64
SKETCH_TYPE = f"struct<{', '.join(f'word_{i} bigint' for i in range(_SKETCH_BITS * _PLANE_WORDS))}>"

# Ball radius as a multiple of `max_distance`. The margin avoids emitting dense clusters of near misses as pairs.
_BALL_RADIUS_FACTOR = 1.25
# Balls with more members than this are represented by their centre.
_BUCKET_SIZE_THRESHOLD = 16

_HASH_BLOCK_SIZE = 2048
_MULTIPLIERS = np.random.default_rng(0).integers(
    1 << 32, size=(SIGNATURE_SIZE, 1), dtype=np.uint32
) | np.uint32(1)


def signature(tokens: np.ndarray) -> np.ndarray:
    """Compute the MinHash signature of a set of well-mixed 64-bit hashes."""
    values = tokens.astype(np.uint32)
    blocks = (
        values[start : start + _HASH_BLOCK_SIZE]
        for start in range(0, len(values), _HASH_BLOCK_SIZE)
    )
    return reduce(np.minimum, ((_MULTIPLIERS * block).min(axis=1) for block in blocks))


def build_sketches(signatures: np.ndarray) -> pa.Array:
    """Pack MinHash signatures into sketches, with one bit plane per sketch bit."""
    planes = [
        np.packbits((signatures >> 4 + bit & 1).astype(bool), axis=1)
        for bit in range(_SKETCH_BITS)
    ]
    words = np.hstack(planes).view("<i8").T.copy()
    return pa.StructArray.from_arrays(
        list(words), [f"word_{i}" for i in range(len(words))]
    )


def _hamming_distance(left: str, right: str) -> Column:
    """Count the signature positions at which two sketches differ."""
    field_names = (f"word_{i}" for i in range(_SKETCH_BITS * _PLANE_WORDS))
    xor_words = [
        F.col(left)[name].bitwiseXOR(F.col(right)[name]) for name in field_names
    ]
    diff_masks = (
        reduce(lambda acc, x: acc.bitwiseOR(x), xor_words[i::_PLANE_WORDS])
        for i in range(_PLANE_WORDS)
    )
    return reduce(operator.add, map(F.bit_count, diff_masks))


def _child_path(path: Column, child: Column) -> Column:
    """Compute a child bucket's path: a hash of the tokens sampled so far, which seeds the next sampled positions."""
    position = F.pmod(F.xxhash64(path, child), F.lit(SIGNATURE_SIZE)).cast("int")
    return F.xxhash64(path, child, F.col("signature")[position])


def _binomial_pmf(p: float) -> np.ndarray:
    n = SIGNATURE_SIZE
    return np.array([math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)])


@dataclass(frozen=True)
class ChosenPathLSH:
    """Chosen Path LSH search for candidate pairs with a Jaccard similarity of at least `threshold`.

    `recall` applies to the worst case: a pair exactly at the threshold whose buckets are all split to the
    maximum depth. Other matching pairs have much higher recall. Bucket sizes are checked at each of `depths`;
    a bucket that still exceeds `bucket_limit` balls at the last is searched exhaustively, in blocks of that size.
    """

    threshold: float = 0.8
    recall: float = 0.99
    depths: Sequence[int] = (2, 6, 12)
    bucket_limit: int = 128

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")

    @property
    def max_distance(self) -> int:
        """Sketch distance cutoff, which a pair at the threshold exceeds with probability at most (1 - recall) / 100."""
        cdf = _binomial_pmf((1 - self.threshold) * _TELLS_APART).cumsum()
        return int(np.searchsorted(cdf, 1 - (1 - self.recall) / 100))

    @property
    def n_runs(self) -> int:
        """Minimum number of runs for which the probability of missing a pair in all of them meets the recall target."""
        similarities = np.linspace(0, 1, SIGNATURE_SIZE + 1)
        extra_child_prob, n_children = math.modf(1 / self.threshold)
        miss_prob = np.zeros_like(similarities)
        for _ in range(self.depths[-1]):
            child_miss_prob = 1 - similarities * (1 - miss_prob)
            miss_prob = child_miss_prob**n_children * (
                1 - extra_child_prob + extra_child_prob * child_miss_prob
            )
        pmf = _binomial_pmf(self.threshold)
        return next(
            runs
            for runs in count(1)
            if pmf[1:] @ miss_prob[1:] ** runs <= 0.99 * (1 - self.recall)
        )

    def search(
        self, sets: DataFrame, materialize: Callable[[DataFrame], DataFrame]
    ) -> tuple[DataFrame, DataFrame]:
        """Find candidates in `sets`, which has `node`, `size`, `rank` (by size), `signature`, `sketch` and `payload`.

        Returns the sets that share a bucket (`node`, `size`, `payload`, `ball`, `ball_nodes`, `ball_size`) and
        the candidate ball pairs (`ball`, `other`). `materialize` persists intermediate results that are reused.
        """
        members = sets.withColumn(
            "path", F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(self.n_runs)))
        )
        for _ in range(self.depths[0]):
            members = members.withColumn(
                "child", F.explode(self._child_numbers(F.col("path")))
            )
            members = members.withColumn(
                "path", _child_path(F.col("path"), F.col("child"))
            )
        # Most buckets are singletons. Filter them out using only the path column, before selecting pivots.
        paths = materialize(
            members.groupBy("path").count().filter(F.col("count") > 1).select("path")
        )
        collisions = materialize(
            members.select("path", "node", "rank").join(
                paths.hint("shuffle_hash"), "path"
            )
        )
        pivot_expr = F.array(
            F.min_by("node", "rank"), F.min_by("node", F.xxhash64("path", "rank"))
        )
        pivots = (
            collisions.groupBy(*hash_prefixed_keys(["path"]))
            .agg(pivot_expr.alias("pivots"))
            .select("path", "pivots")
        )
        sets = bloom_prefilter(sets, F.col("node"), collisions.select("node"))
        balls = materialize(
            self._balls(collisions.drop("rank").join(pivots, "path"), sets, materialize)
        )

        entry_cols = ["ball", "stand_in", "radius"]
        frontier = balls.select("node", "signature", "paths", *entry_cols)
        leaves = []
        for depth, next_depth in zip(self.depths, (*self.depths[1:], None)):
            members = frontier.select(
                "node", F.explode("paths").alias("path"), *entry_cols
            )
            entries = members.groupBy("path", "ball", "stand_in").agg(
                F.max("radius").alias("radius")
            )
            sizes = entries.groupBy("path").agg(
                F.count("*").alias("n"), (F.min("ball") < F.max("ball")).alias("mixed")
            )
            sizes = materialize(sizes.filter("mixed").drop("mixed"))
            is_large = F.col("n") > self.bucket_limit
            if next_depth is None or not sizes.filter(is_large).count():
                leaves.append(entries.join(sizes, "path"))
                break
            leaves.append(entries.join(sizes.filter(~is_large), "path"))
            oversized = members.join(sizes.filter(is_large), "path")
            to_split = oversized.groupBy("node").agg(
                F.collect_list("path").alias("paths")
            )
            child_paths = F.col("paths")
            for _ in range(depth, next_depth):
                child_paths = F.flatten(F.transform(child_paths, self._children))
            frontier = materialize(
                frontier.drop("paths")
                .join(to_split, "node")
                .withColumn("paths", child_paths)
            )
        pairs = self._brute_force(reduce(DataFrame.union, leaves), balls)
        return (
            balls.select("node", "size", "payload", "ball", "ball_nodes", "ball_size"),
            pairs,
        )

    def _child_numbers(self, path: Column) -> Column:
        uniform_sample = F.pmod(F.xxhash64(path), F.lit(1 << 20)) / (1 << 20)
        return F.sequence(
            F.lit(1), F.floor(1 / self.threshold + uniform_sample).cast("int")
        )

    def _children(self, path: Column) -> Column:
        return F.transform(
            self._child_numbers(path), lambda child: _child_path(path, child)
        )

    def _balls(
        self,
        collisions: DataFrame,
        sets: DataFrame,
        materialize: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Assign each set, with its `paths`, to the nearby pivot that has the most neighbours, or to itself.

        `stand_in` is the node that represents the set in buckets, and `radius` is the sketch distance to it.
        """
        pivots = F.array_union(
            F.flatten(F.collect_list("pivots")), F.array("node")
        ).alias("pivots")
        nodes = materialize(
            sets.join(
                collisions.groupBy("node").agg(
                    F.collect_list("path").alias("paths"), pivots
                ),
                "node",
            )
        )
        centres = nodes.select(
            F.col("node").alias("ball"), "rank", F.col("sketch").alias("centre")
        )
        neighbours = materialize(
            nodes.select("node", "size", "sketch", F.explode("pivots").alias("ball"))
            .join(centres, "ball")
            .select(
                "node",
                "size",
                "ball",
                "rank",
                _hamming_distance("sketch", "centre").alias("radius"),
            )
            .filter(F.col("radius") <= _BALL_RADIUS_FACTOR * self.max_distance)
        )
        votes = (
            neighbours.groupBy(*hash_prefixed_keys(["ball"]))
            .agg(F.count("*").alias("votes"))
            .select("ball", "votes")
        )
        best_ball = F.max(F.struct("votes", "rank", "ball", "radius")).alias("best")
        assigned = neighbours.join(votes, "ball").groupBy("node", "size").agg(best_ball)
        assigned = assigned.select("node", "size", "best.ball", "best.radius")
        aggs = F.count("*").alias("ball_nodes"), F.sum("size").alias("ball_size")
        totals = (
            assigned.groupBy(*hash_prefixed_keys(["ball"]))
            .agg(*aggs)
            .select("ball", "ball_nodes", "ball_size")
        )
        is_large_ball = F.col("ball_nodes") > _BUCKET_SIZE_THRESHOLD
        representative_cols = {
            "stand_in": F.when(is_large_ball, F.col("ball")).otherwise(F.col("node")),
            "radius": F.when(is_large_ball, F.col("radius")).otherwise(0),
        }
        return (
            assigned.drop("size")
            .join(totals, "ball")
            .withColumns(representative_cols)
            .join(nodes.drop("pivots"), "node")
        )

    def _brute_force(self, leaves: DataFrame, sets: DataFrame) -> DataFrame:
        """Find candidate ball pairs with a blocked self-join within each leaf bucket.

        Sketch distance is a metric, so by the triangle inequality two sets can match only if their
        representatives are within `max_distance` plus both radii.
        """
        n_blocks = F.ceil(F.col("n") / self.bucket_limit)
        left = leaves.join(
            sets.select(F.col("node").alias("stand_in"), "sketch"), "stand_in"
        ).select(
            "path",
            F.pmod(F.xxhash64("stand_in"), n_blocks).alias("row"),
            F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("column"),
            "ball",
            "radius",
            "sketch",
        )
        right = left.toDF(
            "path", "column", "row", "other", "other_radius", "other_sketch"
        )
        distance_bound = self.max_distance + F.col("radius") + F.col("other_radius")
        return (
            left.join(right, ["path", "row", "column"])
            .filter(
                (F.col("ball") < F.col("other"))
                & (_hamming_distance("sketch", "other_sketch") <= distance_bound)
            )
            .select("ball", "other")
            .distinct()
        )
