"""Sets of keys as bitmaps of a fixed size, for tasks to look up.

A bitmap takes the same memory whatever the number of hashes. It never misses a
hash of the set; what it lets through by chance a join sorts out afterwards.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def build(hashes: DataFrame, slot_bits: int) -> np.ndarray:
    """The slots (leading ``slot_bits`` bits) taken by the column ``hash``.

    Spark fills the bitmap in blocks of 4 KB; the driver lays them side by
    side, so it receives 2**slot_bits bits at most."""
    slots = hashes.select((F.shiftrightunsigned("hash", 64 - slot_bits) + 1).alias("s"))
    blocks = slots.groupBy(F.bitmap_bucket_number("s").alias("b")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("s")).alias("bits")
    )
    taken = np.zeros((1 << slot_bits) // 8, "u1")
    for row in blocks.toLocalIterator():
        at = (row["b"] - 1) * len(row["bits"])
        taken[at : at + len(row["bits"])] = np.frombuffer(row["bits"], "u1")
    return taken


def split_by_membership(rows: DataFrame, members: DataFrame, key: str, slot_bits: int = 27) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` may be among ``members`` and those whose key is not,
    with DataFrame functions alone. Every task receives the bitmap, 2**slot_bits bits at most."""
    slot = F.pmod(F.xxhash64(key), F.lit(1 << slot_bits)) + 1
    blocks = members.select(slot.alias("s")).groupBy(F.bitmap_bucket_number("s").alias("_block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("s")).alias("_bits")
    )
    at = F.bitmap_bit_position(slot)
    octet = F.conv(F.hex(F.substring("_bits", (F.shiftright(at, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    taken = F.shiftright(octet, 0).bitwiseAND(F.element_at(F.array(*[F.lit(1 << b) for b in range(8)]), (at % 8 + 1).cast("int"))) != 0
    marked = rows.join(F.broadcast(blocks), F.bitmap_bucket_number(slot) == F.col("_block"), "left")
    there = F.coalesce(taken, F.lit(False))
    return marked.filter(there).select(*rows.columns), marked.filter(~there).select(*rows.columns)


def contains(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the hashes fall on a taken slot."""
    slot_bits = (len(bitmap) * 8).bit_length() - 1
    slots = hashes >> np.uint64(64 - slot_bits)
    return (bitmap[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype("u1")) & 1 == 1
