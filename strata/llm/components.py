"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import materialise
from strata.operators.popular import look_up, popular_keys

#: Edges of one node from which they are spread over several tasks.
BUSY_NODE = 100_000


def _with_lowest(pairs: DataFrame, busy: bool) -> DataFrame:
    """``pairs`` with the ``lowest`` other of each node; the pairs of ``busy`` nodes are spread over tasks."""
    lowest = pairs.groupBy("node").agg(F.min("other").alias("lowest"))
    return look_up(pairs, lowest, "node", "lowest", popular_keys(pairs, ["node"]) if busy else None, "other")


def _state(edges: DataFrame) -> tuple[bool, bool]:
    """Whether every node has one edge, and that to a node without any; and whether a node has BUSY_NODE edges."""
    ends = edges.select("node", F.lit(1).alias("out"), F.lit(0).alias("into")).unionAll(
        edges.select("other", F.lit(0), F.lit(1))
    )
    seen = ends.groupBy("node").agg(F.sum("out").alias("out"), F.sum("into").alias("into"))
    loose = (F.col("out") > 1) | ((F.col("out") == 1) & (F.col("into") > 0))
    found = seen.agg(F.max(loose).alias("loose"), F.max(F.col("out") + F.col("into")).alias("most")).first()
    return not found.loose, (found.most or 0) >= BUSY_NODE


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node with an edge.

    Alternates large-star and small-star steps: every node's neighbours are linked to the
    smallest of them until only stars are left, which takes a number of steps near the
    logarithm of the longest path.  Each step is a few joins over the remaining edges, whose
    count never grows beyond that of the input; nothing is gathered per component, nor per node
    where one has very many edges.
    Edges with a null end or from a node to itself are ignored.
    """
    a, b = F.col(left), F.col(right)
    now = edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct()
    now = materialise(now, "components")
    while True:
        settled, busy = _state(now)
        if settled:
            break
        both = _with_lowest(now.unionAll(now.select(F.col("other").alias("node"), F.col("node").alias("other"))), busy)
        large = both.where("other > node").select(
            F.col("other").alias("node"), F.least("node", "lowest").alias("other")
        ).distinct()
        small = _with_lowest(large, busy)
        small = small.select("node", F.col("lowest").alias("other")).unionAll(
            small.where("other != lowest").select(F.col("other"), F.col("lowest"))
        ).distinct()
        now = materialise(small, "components")
    roots = now.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return now.select("node", F.col("other").alias("component")).unionAll(roots)
