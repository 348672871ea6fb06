"""Bit-sliced Bloom filters: multiple sets share one table, so a single lookup tests membership in all of them."""

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_HASHES = 3
BITS_PER_ELEMENT = 16

# Size cap for the broadcast table. Overfilled filters give more false positives, but never false negatives.
MAX_TABLE_BYTES = 64 << 20
# Size cap for the `bloom_prefilter` bitmap, in 64-bit words. The same trade-off applies.
SIEVE_WORDS = 1 << 18


def bloom_prefilter(rows: DataFrame, key: Column, lookup_keys: DataFrame) -> DataFrame:
    """Keep rows whose `key` is in the single-column `lookup_keys`, plus some false positives, without shuffling `rows`.

    Use this before a selective join on a large table with wide rows. Both keys must have the same data type.
    """

    def hash_to_slot(value: Column | str) -> tuple[Column, Column]:
        slot = F.pmod(F.xxhash64(value), F.lit(64 * SIEVE_WORDS))
        return F.shiftright(slot, 6), (slot % 64).cast("int")

    slots = lookup_keys.select(*hash_to_slot(*lookup_keys.columns)).toDF(
        "_word", "_bit"
    )
    bitmap = slots.groupBy("_word").agg(
        F.expr("bit_or(shiftleft(1L, _bit))").alias("_bits")
    )
    word, bit = hash_to_slot(key)
    return rows.join(
        F.broadcast(bitmap),
        (word == F.col("_word")) & (F.getbit("_bits", bit) == 1),
        "left_semi",
    )


@dataclass(frozen=True)
class BitSlicedBloomFilter:
    """Bloom filters for multiple sets. Each slot of set `s` is stored in bit `s % 8` of `table[s // 8, slot]`."""

    table: Broadcast
    false_positive_rates: np.ndarray

    @classmethod
    def build(
        cls,
        members: DataFrame,
        n_sets: int,
        max_set_size: int,
        max_bytes: int = MAX_TABLE_BYTES,
    ):
        """Build the filters from rows of `token` (a well-mixed 64-bit hash) and `member_of` (the set index)."""
        n_lanes = max(-(-n_sets // 8), 1)
        target_log2_slots = (BITS_PER_ELEMENT * max_set_size).bit_length()
        n_slots = 1 << max(
            min(target_log2_slots, (max_bytes // n_lanes).bit_length() - 1), 3
        )
        start = F.col("token").bitwiseAND(n_slots - 1)
        stride = F.shiftrightunsigned("token", 32).bitwiseOR(1)
        slots = F.array(
            *((start + probe * stride) % n_slots for probe in range(NUM_HASHES))
        )
        bit = (
            8 * (F.shiftright("member_of", 3).cast("bigint") * n_slots + F.col("slot"))
            + F.col("member_of") % 8
        )
        nonzero_words = (
            members.select("member_of", F.explode(slots).alias("slot"))
            .select(bit.alias("bit"))
            .groupBy(F.shiftright("bit", 6).alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
            .toArrow()
        )
        words = np.zeros(n_lanes * n_slots // 8, "<i8")
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        table = words.view(np.uint8).reshape(n_lanes, n_slots)
        fill_ratios = [
            np.count_nonzero(table[set_id // 8] & (1 << set_id % 8)) / n_slots
            for set_id in range(n_sets)
        ]
        return cls(
            members.sparkSession.sparkContext.broadcast(table),
            np.array(fill_ratios) ** NUM_HASHES,
        )

    def masks(self, tokens: np.ndarray) -> np.ndarray:
        """Return a bitmask per token of the sets that may contain it, with one row of bytes per eight sets."""
        table = self.table.value
        slot = tokens.astype(np.uint32)
        stride = (tokens >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        matches = np.full((len(table), len(tokens)), 0xFF, np.uint8)
        for _ in range(NUM_HASHES):
            matches &= table.take(slot & np.uint32(table.shape[1] - 1), axis=1)
            slot += stride
        return matches
