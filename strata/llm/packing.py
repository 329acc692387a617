"""Packs indivisible groups of rows into shards of near equal size."""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Parcels that an average shard is put together from.
PARCELS = 256


class Gaps:
    """Free space of open bins, sorted, in leaves of bounded size below one root."""

    LEAF = 512

    def __init__(self):
        self.leaves: list[list[tuple[int, int]]] = [[]]
        self.highest: list[tuple[int, int]] = [(0, 0)]

    def add(self, gap: int, number: int) -> None:
        i = min(bisect_left(self.highest, (gap, number)), len(self.leaves) - 1)
        leaf = self.leaves[i]
        insort(leaf, (gap, number))
        if len(leaf) > self.LEAF:
            half = len(leaf) // 2
            self.leaves[i : i + 1] = [leaf[:half], leaf[half:]]
            self.highest[i : i + 1] = [leaf[half - 1], leaf[-1]]
        else:
            self.highest[i] = leaf[-1]

    def take(self, size: int) -> tuple[int, int] | None:
        """Removes and returns the tightest gap that holds ``size``."""
        i = bisect_left(self.highest, (size, -1))
        if i == len(self.leaves) or not self.leaves[i]:
            return None
        leaf = self.leaves[i]
        found = leaf.pop(bisect_left(leaf, (size, -1)))
        if leaf:
            self.highest[i] = leaf[-1]
        elif len(self.leaves) > 1:
            del self.leaves[i], self.highest[i]
        else:
            self.highest[i] = (0, 0)
        return found


def best_fit(sizes: list[int], capacity: int) -> list[int]:
    """A bin for each size, largest first, each into the fullest bin that still holds it."""
    gaps, bins, out = Gaps(), 0, [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        gap, number = gaps.take(sizes[i]) or (capacity, bins)
        bins = max(bins, number + 1)
        gaps.add(gap - sizes[i], number)
        out[i] = number
    return out


def balanced(sizes: list[int], bins: int) -> list[int]:
    """``best_fit`` with the smallest capacity found that needs no more than ``bins`` bins."""
    low = max([-(-sum(sizes) // bins), *sizes, 1])
    high = max(low, 2 * low)
    best = best_fit(sizes, high)
    while low < high:
        middle = (low + high) // 2
        packed = best_fit(sizes, middle)
        if max(packed, default=0) < bins:
            best, high = packed, middle
        else:
            low = middle + 1
    return best


def pack_shards(docs: DataFrame, shards: int, size: str, group: str, order: str) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Rows that share ``group`` (a whole number, such as a hash of the text; null is a group of its own)
    stay together, and the shards' sums of ``size`` (null: 0) come out near equal.  Best-fit decreasing
    packs parcels: each group over 1/256 of an average shard is one, and the smaller groups are
    gathered in parcels by their number, so that the packing, on the driver, has a few hundred parcels
    for each shard however many rows there are.  Only a group larger than an average shard is split,
    by row.  Slots follow ``order`` within a parcel; rows that tie get slots in any order.  An empty
    table stays empty; columns ``shard`` and ``slot`` are replaced.
    """
    number = F.coalesce(F.col(group).cast("long").cast("string"), F.lit("none"))
    weight = F.coalesce(F.col(size).cast("long"), F.lit(0))
    groups = docs.select(number.alias("__group"), weight.alias("__size")).groupBy("__group").agg(F.sum("__size").alias("__size"))
    total = groups.agg(F.sum("__size")).first()[0] or 0
    parcel, share = max(1, total // (shards * PARCELS)), max(1, -(-total // shards))
    # At most shards * PARCELS groups can be this large.
    large = groups.where(F.col("__size") > parcel).collect()
    spark = docs.sparkSession
    pieces = spark.createDataFrame([(r["__group"], -(-r["__size"] // parcel)) for r in large], "__group string, __pieces long")
    placed = docs.drop("shard", "slot").withColumns({"__group": number, "__size": weight}).join(F.broadcast(pieces), "__group", "left")
    mixed = F.pmod(F.xxhash64("__group"), F.lit(shards * PARCELS)).cast("string")
    placed = placed.withColumns({
        "__parcel": F.when(F.col("__pieces").isNull(), mixed).otherwise(F.col("__group")),
        "__piece": F.when(F.col("__pieces").isNull(), F.lit(-1)).otherwise(F.pmod(F.xxhash64(order), F.col("__pieces"))),
    })
    counts = placed.groupBy("__parcel", "__piece").agg(F.sum("__size").alias("size"), F.count(F.lit(1)).alias("rows")).collect()
    counts.sort(key=lambda r: (r["__parcel"], r["__piece"]))
    split = {r["__group"] for r in large if r["__size"] > share}
    units: dict[tuple, list] = {}
    for r in counts:
        whole = r["__piece"] >= 0 and r["__parcel"] not in split
        units.setdefault((r["__parcel"], 0 if whole else r["__piece"]), []).append(r)
    chosen = balanced([sum(r["size"] for r in rows) for rows in units.values()], shards)
    used, places = [0] * shards, []
    for shard, rows in zip(chosen, units.values(), strict=True):
        for r in rows:
            places.append((r["__parcel"], r["__piece"], shard, used[shard]))
            used[shard] += r["rows"]
    table = spark.createDataFrame(places, "__parcel string, __piece long, shard int, __from long")
    out = placed.join(F.broadcast(table), ["__parcel", "__piece"])
    within = F.row_number().over(Window.partitionBy("__parcel", "__piece").orderBy(order))
    return out.withColumn("slot", F.col("__from") + within - 1).select(*(c for c in docs.columns if c not in ("shard", "slot")), "shard", "slot")
