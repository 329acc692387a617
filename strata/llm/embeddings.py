"""Finds near-duplicate vectors with tiles compared in the order of principal components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import map_batches
from strata.llm.components import connected_components
from strata.llm.storage import materialise
from strata.shipping import ship

#: Vectors in a tile, most tiles there can be, and rows multiplied at once within one.
TILE_ROWS, MOST_TILES, BLOCK = 4096, 4096, 512
#: Leading components summed before the rest is bounded.
LEADING = 16


def _matrix(column) -> np.ndarray:
    """Equally long vectors of a list column as rows, in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        if batch.num_rows:
            unit = _matrix(batch.column(0))
            unit /= np.linalg.norm(unit, axis=1)[:, None]
            total = unit.T @ unit + (0 if total is None else total)
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(list(total), pa.list_(pa.float64()))], names=["row", "sums"])


def principal_axes(vectors: DataFrame, column: str) -> np.ndarray:
    """All principal axes of the vectors' directions, as columns, the widest first."""
    parts = map_batches(vectors.select(column), _moments, "row long, sums array<double>")
    sums = parts.select("row", F.posexplode("sums").alias("at", "value")).groupBy("row", "at").agg(F.sum("value").alias("value")).toPandas()
    size = int(sums["row"].max()) + 1
    square = np.zeros((size, size))
    square[sums["row"], sums["at"]] = sums["value"]
    return np.linalg.eigh(square)[1][:, ::-1]


def _labels(links: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row and column of a block reaches over the block's links."""
    none = np.iinfo(np.int64).max
    while True:
        down = np.minimum(columns, np.where(links, rows[:, None], none).min(axis=0))
        back = np.minimum(rows, np.where(links, down, none).min(axis=1))
        if (down == columns).all() and (back == rows).all():
            return rows, columns
        rows, columns = back, down


def _compare(axes: np.ndarray, least: float):
    def compare(tile: pa.Table) -> pa.Table:
        """Rows ``a``, ``b``, ``n``: a link to keep the tile connected, and links to count for ``a``."""
        ids, copies, side, length = (tile[c].to_numpy() for c in ("id", "copies", "side", "length"))
        unit = _matrix(tile["vector"])
        unit /= np.linalg.norm(unit, axis=1)[:, None]
        turned = unit @ axes
        lead = min(LEADING, turned.shape[1])
        rest = np.linalg.norm(turned[:, lead:], axis=1)[:, None]
        bound = np.hstack([turned[:, :lead], rest])  # its products are never below the cosine
        counts, links = np.zeros(len(ids), np.int64), []
        same = bool((side == 2).all())
        left, right = (np.arange(len(ids)),) * 2 if same else (np.flatnonzero(side == 0), np.flatnonzero(side == 1))
        for i in range(0, len(left), BLOCK):
            for j in range(i if same else 0, len(right), BLOCK):
                a, b = left[i : i + BLOCK], right[j : j + BLOCK]
                able = bound[a] @ bound[b].T >= least - 1e-9
                p, q = np.flatnonzero(able.any(axis=1)), np.flatnonzero(able.any(axis=0))
                if not len(p) or same and i == j and able.sum() == len(a):
                    continue
                a, b = a[p], b[q]
                near = (unit[a] @ unit[b].T >= least) & (length[a][:, None] == length[b])
                if same and i == j:
                    near &= a[:, None] != b
                counts[a] += near @ copies[b]
                if not same or i != j:
                    counts[b] += copies[a] @ near
                p, q = near.any(axis=1), near.any(axis=0)
                if p.any():
                    a, b = a[p], b[q]
                    up, down = _labels(near[np.ix_(p, q)], ids[a], ids[b])
                    links += [(ids[a], up), (ids[b], down)]
        some = np.flatnonzero(counts)
        links.append((ids[some], ids[some]))
        a, b = (np.concatenate(x) for x in zip(*links, strict=True))
        n = np.zeros(len(a), np.int64)
        n[len(a) - len(some) :] = counts[some]
        use = (a != b) | (n > 0)
        return pa.table({"a": a[use], "b": b[use], "n": n[use]})

    return compare


def _tile_pairs(edges: list[float], low: float, high: float, least: float) -> list[tuple[int, int]]:
    """Tiles, as ranges of the first component, that can hold two vectors that are near enough."""
    ends = [low, *edges, high]
    apart = (2 - 2 * least) ** 0.5 + 1e-9  # the distance of two unit vectors at this cosine
    return [(i, j) for i in range(len(ends) - 1) for j in range(i, len(ends) - 1) if ends[j] - ends[i + 1] <= apart]


def near_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", cosine: float = 0.9) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row.

    Two vectors link when their cosine, in double precision, is at least ``cosine``.  ``n_links`` counts the
    other vectors linked with one directly, ``component_id`` is the smallest id reachable, and ``kept``
    tells whether that is the vector itself.  Equal vectors are compared once, with their number.

    Vectors are sorted by their first principal component and cut in tiles; pairs of tiles that are
    too far apart there are left out.  In a pair, the products of the leading components are summed
    first, the lengths of what is left bound the rest, and only blocks in which some pair can still
    reach the threshold are multiplied in full.  The number of comparisons grows with the square of
    the number of different vectors.  Vectors that are null, empty, zero, or hold null or non-finite
    numbers, and rows with a null id, link with nothing; nor do vectors of different lengths.
    """
    ship(__name__.partition(".")[0])
    source = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    usable = source.where(F.col("id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
    # Squares of very small or large numbers leave the range of a double, so such vectors are scaled first.
    widest = F.array_max(F.transform("vector", F.abs))
    usable = usable.withColumn("vector", F.when(widest.between(1e-100, 1e100), F.col("vector")).otherwise(F.transform("vector", lambda x: F.try_divide(x, widest))))
    longest = usable.agg(F.max(F.size("vector"))).first()[0] or 0
    usable = usable.withColumns({"length": F.size("vector"), "vector": F.concat("vector", F.array_repeat(F.lit(0.0), longest - F.size("vector")))})
    classes = usable.groupBy("vector", "length").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    classes = materialise(classes, "vector-classes")
    none = source.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    count = classes.count()
    if count:
        axes = principal_axes(classes, "vector")
        square = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
        first = F.aggregate(F.zip_with("vector", F.array(*map(F.lit, axes[:, 0].tolist())), lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x) / square
        placed = materialise(classes.withColumn("place", first), "vector-places")
        tiles = min(MOST_TILES, -(-count // TILE_ROWS))
        cuts = sorted(set(placed.approxQuantile("place", [i / tiles for i in range(1, tiles)], 0.1 / tiles))) if tiles > 1 else []
        low, high = placed.agg(F.min("place"), F.max("place")).first()
        partners: list[list[tuple[int, int]]] = [[] for _ in range(len(cuts) + 1)]
        for i, j in _tile_pairs(cuts, low, high, cosine):
            partners[i].append((i * MOST_TILES + j, 2 if i == j else 0))
            if i != j:
                partners[j].append((i * MOST_TILES + j, 1))
        spark = vectors.sparkSession
        pairs = spark.createDataFrame([(i, *p) for i, own in enumerate(partners) for p in own], "tile int, pair long, side int")
        tile = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c <= F.col("place"))) if cuts else F.lit(0)
        shared = placed.withColumn("tile", tile).join(pairs, "tile").select("pair", "side", "id", "copies", "length", "vector")
        found = materialise(shared.groupBy("pair").applyInArrow(_compare(axes, cosine), "a long, b long, n long"), "vector-links")
        near = found.groupBy(F.col("a").alias("class")).agg(F.sum("n").alias("near"))
        joined = connected_components(found, "a", "b").withColumnRenamed("node", "class")
        each = classes.withColumnRenamed("id", "class").join(near, "class", "left").join(joined, "class", "left")
        each = each.select("vector", "length", (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("n_links"), F.coalesce("component", "class").alias("component_id"))
        good = usable.join(each, ["vector", "length"]).select("id", "n_links", "component_id")
        bad = source.where(~F.coalesce(F.col("id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0), F.lit(False)))
        none = good.unionAll(bad.select("id", F.lit(0).cast("long"), "id"))
    return none.select(F.col("id").alias("vec_id"), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
