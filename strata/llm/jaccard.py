"""Groups documents whose sets of word n-grams are similar."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import map_batches, mix, slices, words
from strata.llm.components import connected_components
from strata.llm.storage import materialise
from strata.operators.prefilter import likely_in
from strata.shipping import ship

#: Hashes that documents of one candidate group agree on, and the chance to miss a pair at the threshold.
ROWS, MISS = 6, 1e-8
#: Documents and text bytes compared in one tile.
TILE_ROWS, TILE_BYTES = 2000, 16 << 20
#: Stands for the members of a large group whose linked pieces are too small for blocks of their own.
NO_PIECE = -(1 << 63) + 1
_SIGNATURE = "id long, n_shingles long, set_a long, set_b long, keys array<long>"


def shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct n-grams as sorted hashes, end to end, and where each text's begin.

    Words are split at ASCII white space and A-Z are lower-cased; a text of fewer than ``n`` words is
    one n-gram, one without words has none.
    """
    found = words(texts)
    hashes, first = found.hashes(fold_case=True), found.first
    left = np.repeat(first[1:], np.diff(first)) - np.arange(len(hashes))
    inside = np.arange(len(hashes)) - np.repeat(first[:-1], np.diff(first))
    padded = np.append(hashes, np.zeros(n, np.uint64))
    grams = np.zeros(len(hashes), np.uint64)
    for i in range(n):
        grams = mix(grams * np.uint64(3) + np.where(left > i, padded[i : i + len(hashes)], np.uint64(i)))
    use = (left >= n) | (inside == 0)
    doc = np.repeat(np.arange(len(first) - 1), np.diff(first))[use]
    grams = grams[use]
    order = np.lexsort((grams, doc))
    doc, grams = doc[order], grams[order]
    new = np.concatenate([[True], (np.diff(doc) != 0) | (grams[1:] != grams[:-1])]) if len(doc) else np.zeros(0, bool)
    return grams[new], np.searchsorted(doc[new], np.arange(len(first)))


def _signatures(n: int, bands: int):
    factors = np.random.default_rng(9).integers(0, 1 << 63, bands * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                grams, first = shingles(part.column(1), n)
                sizes = np.diff(first)
                full = np.flatnonzero(sizes)
                sets = np.zeros((2, len(sizes)), np.uint64)
                keys = np.zeros((len(full), bands), np.uint64)
                if len(full):
                    starts = first[:-1][full]
                    sets[0][full] = np.add.reduceat(mix(grams), starts)
                    sets[1][full] = np.add.reduceat(mix(grams ^ np.uint64(0x5851F42D4C957F2D)), starts)
                    for i, factor in enumerate(factors):
                        lowest = np.minimum.reduceat(grams * factor, starts)
                        keys[:, i // ROWS] = mix(keys[:, i // ROWS] + lowest + np.uint64(i))
                lengths = np.where(sizes > 0, bands, 0)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(keys.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes), *(pa.array(s.view(np.int64)) for s in sets), lists],
                    names=["id", "n_shingles", "set_a", "set_b", "keys"],
                )

    return sign


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """Each set hashed to one row of bits, about twice as many as the largest set has members."""
    width = 64 << max(0, min(10, ceil(log(max(map(len, sets)) * 2 / 64, 2))))
    bits = np.zeros((len(sets), width // 8), np.uint8)
    for row, members in zip(bits, sets, strict=True):
        flags = np.zeros(width, np.uint8)
        flags[(members >> np.uint64(20)) % np.uint64(width)] = 1
        row[:] = np.packbits(flags)
    return bits.view(np.uint64)


def similar_links(sets: list[np.ndarray], side: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """Links between sets that join all that are connected at ``similarity`` or more.

    ``side`` tells the two halves of a tile: 0 and 1 are compared with each other only, 2 with all.
    Sets are taken by size, so each is compared with a band of sizes only.  A bit that one bitmap has
    and the other lacks is a member that is not shared, which bounds the overlap from above; what
    the bound leaves is intersected.  Sets that are already connected are not compared again.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes, bits = np.array([len(sets[i]) for i in order]), _bitmaps([sets[i] for i in order])
    half, group, links = side[order], np.arange(len(order)), []
    limit = np.searchsorted(sizes, sizes / similarity + 1e-9, side="right")
    for i, stop in enumerate(limit.tolist()):
        rest = np.arange(i + 1, stop)
        rest = rest[(group[rest] != group[i]) & ((half[rest] != half[i]) | (half[i] == 2))]
        if not len(rest):
            continue
        needed = np.ceil(similarity * (sizes[i] + sizes[rest]) / (1 + similarity) - 1e-9)
        bound = sizes[i] - np.bitwise_count(bits[i] & ~bits[rest]).sum(axis=1, dtype=np.int64)
        for j in rest[bound >= needed].tolist():
            if group[j] == group[i]:
                continue
            shared = len(np.intersect1d(sets[order[i]], sets[order[j]], assume_unique=True))
            # The ratio is compared in hundredths to stay exact where the threshold is met.
            if 100 * shared >= round(100 * similarity) * (sizes[i] + sizes[j] - shared):
                group[group == group[j]] = group[i]
                links.append((order[i], order[j]))
    return links


def _compare(n: int, similarity: float):
    def compare(tile: pa.Table) -> pa.Table:
        ids, side = tile["id"].to_numpy(), tile["side"].to_numpy()
        sets: list[np.ndarray] = []
        for batch in tile.select(["text"]).combine_chunks().to_batches():
            for part in slices(batch, "text"):
                grams, first = shingles(part.column(0), n)
                sets += [grams[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
        links = similar_links(sets, side, similarity)
        return pa.table({"a": pa.array([int(ids[i]) for i, _ in links], pa.int64()), "b": pa.array([int(ids[j]) for _, j in links], pa.int64())})

    return compare


def _placed(members: DataFrame, similarity: float) -> DataFrame:
    """``members`` with the ``band`` of their set's size and whether their group of candidates ``fits`` one tile."""
    groups = members.groupBy("component").agg(F.count(F.lit(1)).alias("rows"), F.sum("bytes").alias("size"))
    fits = (F.col("rows") <= TILE_ROWS) & (F.col("size") <= TILE_BYTES)
    band = F.floor(F.log(F.col("n_shingles").cast("double")) / F.lit(-log(similarity) + 1e-9))
    return members.join(groups.withColumn("fits", fits).select("component", "fits"), "component").withColumn("band", band)


def _blocks() -> Column:
    """How many blocks, of which two fill a tile, a group of members takes."""
    return F.greatest(F.ceil(F.count(F.lit(1)) * 2 / TILE_ROWS), F.ceil(F.sum("bytes") * 2 / TILE_BYTES))


def _first_tiles(placed: DataFrame) -> DataFrame:
    """``id``, ``tile`` and ``side``: whole small groups, and blocks of large ones with a few leaders.

    Most members of a large group are like its leaders, so this links them while each is sent once.
    """
    small = placed.where("fits").select("id", F.xxhash64("component").alias("tile"), F.lit(2).alias("side"))
    large = placed.where("NOT fits")
    counts = large.groupBy("component", "band").agg(_blocks().alias("blocks"), F.min_by("id", F.xxhash64("id")).alias("one"), F.min("id").alias("two"))
    mine = large.join(counts, ["component", "band"]).select("id", "component", "band", F.pmod(F.xxhash64("id"), F.col("blocks")).alias("block"))
    near = F.explode(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1)).alias("band")
    leaders = counts.select("component", near, F.explode(F.array("one", "two")).alias("id")).join(counts.select("component", "band", "blocks"), ["component", "band"])
    leaders = leaders.select("id", "component", "band", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    together = mine.unionByName(leaders).distinct()
    return small.unionAll(together.select("id", F.xxhash64("component", "band", "block").alias("tile"), F.lit(2).alias("side")))


def _second_tiles(large: DataFrame, pieces: DataFrame) -> DataFrame:
    """``id``, ``tile`` and ``side``: tiles in which all members of like size meet that are not linked yet.

    ``pieces`` (``node``, ``component``) are the parts that are linked already.  A group that is one piece
    is done.  A piece that fills blocks gets its own, which do not meet each other; the rest share blocks.
    Each block meets the others of its band of sizes and those of the next.
    """
    large = large.join(pieces.select(F.col("node").alias("id"), F.col("component").alias("piece")), "id", "left").withColumn("piece", F.coalesce("piece", "id"))
    apart = large.groupBy("component").agg(F.min("piece").alias("a"), F.max("piece").alias("b")).where("a < b").select("component")
    sizes = large.groupBy("component", "band", "piece").agg(F.when(_blocks() > 1, F.col("piece")).alias("own"))
    large = large.join(apart, "component").join(sizes, ["component", "band", "piece"]).withColumn("own", F.coalesce("own", F.lit(NO_PIECE)))
    counts = materialise(large.groupBy("component", "band", "own").agg(_blocks().alias("blocks")), "shingle-blocks")
    near = F.explode(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1)).alias("band")
    others = counts.select("component", near, F.col("band").alias("other"), F.col("own").alias("other_own"), F.col("blocks").alias("others"))
    meets = counts.join(others, ["component", "band"]).where(f"own != other_own OR own = {NO_PIECE}")
    large = large.select("id", "component", "band", "own").join(meets, ["component", "band", "own"]).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    large = large.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("others") - 1)).alias("second"))
    mine, other = F.struct("band", "own", "block"), F.struct(F.col("other").alias("band"), F.col("other_own").alias("own"), F.col("second").alias("block"))
    side = F.when(mine == other, 2).when(mine < other, 0).otherwise(1)
    return large.select("id", F.xxhash64("component", F.least(mine, other), F.greatest(mine, other)).alias("tile"), side.alias("side"))


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", n: int = 5, similarity: float = 0.8) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id reachable over links) of every row.

    Two documents link when the Jaccard similarity of their sets of ``n``-word shingles is at least
    ``similarity`` (in whole hundredths).  Equal sets are one class from the start, so copies are never
    compared.  Classes that agree on the smallest of several hashes become candidates (a pair at
    the threshold is missed once in 100 million), and only these are compared, in tiles by set size.
    Members of large groups meet a few leaders first, and then only those that are still apart.
    Texts without words, null ones included, link with nothing.  Rows that repeat an id are linked
    with each other.  Null ids are left out of links and are their own component, null.
    """
    ship(__name__.partition(".")[0])
    bands = ceil(log(MISS) / log(1 - similarity**ROWS))
    source = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    signed = materialise(map_batches(source, _signatures(n, bands), _SIGNATURE), "shingle-signatures")
    linked = signed.where("n_shingles > 0 AND id IS NOT NULL")
    classes = linked.groupBy("set_a", "set_b").agg(F.min(F.struct("id", "n_shingles", "keys")).alias("first"))
    classes = materialise(classes.select("set_a", "set_b", "first.*"), "shingle-classes")
    keys = classes.select("id", F.posexplode("keys").alias("band", "key")).select("id", F.xxhash64("band", "key").alias("key"))
    shared = keys.groupBy("key").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    candidates = connected_components(keys.join(shared, "key").where("id > least").select("id", "least").distinct(), "id", "least")
    members = source.select("id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("bytes"))
    members = candidates.select(F.col("node").alias("id"), "component").join(classes.select("id", "n_shingles"), "id").join(members, "id")
    placed = materialise(_placed(members, similarity), "shingle-candidates")

    def compared(members: DataFrame, tiles: DataFrame) -> DataFrame:
        # Most texts are like no other, and are not moved.
        texts = likely_in(source, members, "id").join(tiles, "id")
        return texts.groupBy("tile").applyInArrow(_compare(n, similarity), "a long, b long")

    links, large = materialise(compared(placed, _first_tiles(placed)), "shingle-links"), placed.where("NOT fits")
    if not large.isEmpty():
        links = links.unionAll(compared(large, _second_tiles(large, connected_components(links, "a", "b"))))
    same = linked.join(classes.select("set_a", "set_b", F.col("id").alias("class")), ["set_a", "set_b"]).select("id", "class")
    repeated = same.groupBy("id").agg(F.min("class").alias("a"), F.max("class").alias("b")).where("a < b").select("a", "b")
    joined = connected_components(links.unionAll(repeated), "a", "b")
    final = same.join(joined.withColumnRenamed("node", "class"), "class", "left").groupBy("id").agg(F.min(F.coalesce("component", "class")).alias("component"))
    out = signed.select("id", "n_shingles").join(final, "id", "left")
    return out.select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component", "id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", n: int = 5, similarity: float = 0.8) -> DataFrame:
    """``docs`` without those that a document with a smaller id is similar to, over any chain of links."""
    found = similar_documents(docs, doc_id, text, n, similarity).where("component_id < doc_id").select(F.col("doc_id").alias("__id")).distinct()
    return docs.join(found, F.col(doc_id) == F.col("__id"), "left_anti")
