"""Mixes sources to target sizes by repeating and sampling whole documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.storage import materialise

#: Words at which a document's weight in the odds is half of the greatest.
HALF_WEIGHT = 500
#: Slices of the ranking in which a source's sizes are summed before single documents are.
SLICES = 4096


def word_count(text: Column) -> Column:
    """How many words, split at ASCII white space, a text has; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """``sources`` (``source``, ``size``, ``weight``) with ``target``.

    The targets add up to ``share`` of all sizes and follow the weights, but none is over ``most``
    times its source's size; what such a source cannot take is shared among the others, again by
    weight, until none is above.  If all are full, the rest is dropped.
    """
    total = share * (sources.agg(F.sum("size")).first()[0] or 0)
    limit, level = F.col("size") * F.lit(float(most)), 0.0
    while True:
        full = limit <= F.col("weight") * F.lit(level)
        left = sources.agg(F.sum(F.when(full, limit)).alias("taken"), F.sum(F.when(~full, F.col("weight"))).alias("weight")).first()
        if not left.weight:
            break
        raised = (total - (left.taken or 0.0)) / left.weight
        if raised <= level:
            break
        level = raised
    return sources.withColumn("target", F.least(limit, F.col("weight") * F.lit(level)))


def inclusion(part: Column, size: Column, mean_weight: Column) -> tuple[Column, Column]:
    """The planned chances that a document is, and is not, in a sample that takes ``part`` (0 to 1) of its source.

    A document weighs size / (size + HALF_WEIGHT), so long ones, which teach more context, are likelier.
    ``mean_weight`` is the source's mean weight by size; thus the planned sizes add up to ``part`` exactly.
    """
    lean = F.least(part, 1 - part) * (size / (size + HALF_WEIGHT) - mean_weight)
    return part + lean, (1 - part) - lean


def mix_sources(sized: DataFrame, goals: DataFrame, doc_id: str, source: str, size: str, seed: int = 7) -> DataFrame:
    """``sized`` with ``copies``: how often the mix takes each document.

    ``goals`` has ``source``, ``size`` and ``target``; a source without a goal is not taken.  Every
    document gets the whole part of target / size copies.  One more copy goes to a sample in Pareto
    order: documents are ranked by random odds divided by their odds of inclusion, which favour long
    documents (see ``inclusion``).  Those larger than the rest of the target are passed
    over, and the first of the others whose sizes fit are taken.  This is repeated with what remains,
    or, if the largest document that still fits is over half of it, that one is taken, until no
    document fits.  What remains at least halves each time, so there are few repeats.

    Random numbers are hashes of ``doc_id``, so reruns agree; rows that repeat an id are ranked by
    size.  A null source is a source; a null size counts as 0.  A source's ranking is summed in slices
    first, so no task sorts a whole source.
    """
    key = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit(""))
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("size")).otherwise(F.lit(0.0))
    place_type = T.StructType([T.StructField("chance", T.DoubleType()), T.StructField("id", sized.schema[doc_id].dataType), T.StructField("size", T.LongType())])
    # A step takes the documents from one place of the ranking to another that are no larger than its room.
    steps_type = T.ArrayType(T.StructType([T.StructField("from", place_type), T.StructField("upto", place_type), T.StructField("room", T.DoubleType())]))
    docs = sized.withColumns({"__source": key(source), "__size": F.coalesce(F.col(size).cast("long"), F.lit(0))})
    weighed = F.sum(F.col("__size") * (F.col("__size") / (F.col("__size") + HALF_WEIGHT))) / F.greatest(F.sum("__size"), F.lit(1))
    means = docs.groupBy("__source").agg(weighed.alias("__mean"))
    state = goals.select(
        key("source").alias("__source"), (rate - F.floor(rate)).alias("__part"), F.floor(rate).alias("__whole"), (rate > F.floor(rate)).alias("__open"),
        (F.col("target") - F.floor(rate) * F.col("size")).cast("double").alias("__rest"), F.array().cast(steps_type).alias("__steps"),
    ).join(means, "__source", "left")
    docs = docs.withColumn("__random", (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id)), 12) + 0.5) / F.lit(float(1 << 52)))
    # Random odds over the odds of inclusion, as a number from 0 to 1 that is spread evenly, so that slices are of like size.
    part, random = F.col("__part"), F.col("__random")
    planned, missed = inclusion(part, F.col("__size"), F.col("__mean"))
    low, high = random * part * missed, (1 - random) * (1 - part) * planned
    chance = F.when(F.col("__open"), low / (low + high))
    place = F.struct(chance.alias("chance"), F.col(doc_id).alias("id"), F.col("__size").alias("size"))
    taken = F.exists("__steps", lambda s: (F.col("__place") >= s["from"]) & (F.col("__place") <= s["upto"]) & (F.col("__size") <= s["room"]))
    first = True
    while True:
        state = materialise(state, "mix-steps")
        fitting = docs.select("__source", "__size", "__random", doc_id).join(state.where("__open"), "__source").withColumn("__place", place)
        fitting = fitting.where((F.col("__size") <= F.col("__rest")) & ~taken)
        move = materialise(_next_moves(fitting, first), "mix-moves")
        if move.isEmpty():
            break
        state, first = _moved(state, fitting, move, place_type), False
    docs = docs.join(state, "__source", "left").withColumn("__place", place)
    copies = F.coalesce(F.col("__whole") + (F.col("__open") & taken).cast("int"), F.lit(0)).cast("int")
    return docs.withColumn("copies", copies).select(*(c for c in sized.columns if c != "copies"), "copies")


def _next_moves(fitting: DataFrame, first: bool) -> DataFrame:
    """For each source with a document that fits: the one to ``__pick``, or the slice (``__edge``) in
    which the ranking exceeds the rest, with the sizes ``__before`` it; neither if all ``__sum`` fits."""
    sums = fitting.groupBy("__source", F.floor(F.col("__place.chance") * SLICES).alias("__slice")).agg(
        F.sum("__size").alias("__sum"), F.max(F.struct("__size", "__place")).alias("__largest"), F.first("__rest").alias("__rest")
    )
    sums = sums.withColumn("__before", F.sum("__sum").over(Window.partitionBy("__source").orderBy("__slice")) - F.col("__sum"))
    at_edge = F.expr("__before <= __rest AND __before + __sum > __rest")
    moves = sums.groupBy("__source").agg(
        F.max("__largest").alias("__largest"), F.sum("__sum").alias("__sum"), F.first("__rest").alias("__rest"),
        F.max(F.when(at_edge, F.col("__slice"))).alias("__edge"), F.max(F.when(at_edge, F.col("__before"))).alias("__before"),
    ).where("__largest.__size > 0")
    pick = F.col("__edge").isNotNull() & (2 * F.col("__largest.__size") > F.col("__rest")) & F.lit(not first)
    return moves.select(
        "__source", "__sum", F.when(pick, F.col("__largest.__place")).alias("__pick"), F.when(~pick, F.col("__edge")).alias("__edge"), "__before"
    )


def _moved(state: DataFrame, fitting: DataFrame, moves: DataFrame, place_type: T.StructType) -> DataFrame:
    """``state`` after ``moves``: one more step for each of their sources, and what then remains."""
    at_edge = fitting.join(moves.select("__source", "__edge", "__before"), "__source").where(F.floor(F.col("__place.chance") * SLICES) == F.col("__edge"))
    upto = F.sum("__size").over(Window.partitionBy("__source").orderBy("__place").rowsBetween(Window.unboundedPreceding, 0))
    fits = at_edge.withColumn("__upto", F.col("__before") + upto).where("__upto <= __rest")
    last = fits.groupBy("__source").agg(F.max("__place").alias("__last"), F.max("__upto").alias("__taken"))
    bound = lambda chance: F.struct(chance.cast("double").alias("chance"), F.lit(None).alias("id"), F.lit(None).alias("size")).cast(place_type)
    start = F.coalesce("__pick", bound(F.lit(0)))
    end = F.coalesce("__pick", "__last", bound(F.coalesce(F.col("__edge") / SLICES, F.lit(1))))
    used = F.when(F.col("__pick").isNotNull(), F.col("__pick.size")).when(F.col("__edge").isNull(), F.col("__sum")).otherwise(F.coalesce("__taken", "__before"))
    step = F.array(F.struct(start.alias("from"), end.alias("upto"), F.col("__rest").alias("room")))
    after = state.join(moves, "__source", "left").join(last, "__source", "left")
    moved = F.col("__sum").isNotNull()
    return after.select(
        "__source", "__part", "__mean", "__whole", "__open", F.when(moved, F.col("__rest") - used).otherwise(F.col("__rest")).alias("__rest"),
        F.when(moved, F.concat("__steps", step)).otherwise(F.col("__steps")).alias("__steps"),
    )


def mix_by_weight(
    docs: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0), share: float = 1.5, most: float = 2.0, doc_id: str = "doc_id", source: str = "source", text: str = "text"
) -> DataFrame:
    """``doc_id``, ``size`` (words), ``source_size``, ``target`` and ``copies`` of every document.

    Sources, in the order of their names with null last, have the ``weights`` in turn; ``targets`` says
    how ``share`` and ``most`` turn these into target sizes, and ``mix_sources`` how documents are taken.
    """
    sized = materialise(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size")), "mix-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one row per source
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    goals = materialise(targets(materialise(sources.withColumn("weight", weight), "mix-sources"), share, most), "mix-targets")
    mixed = mix_sources(sized, goals, "doc_id", "source", "size")
    known = goals.select(F.col("source").alias("__name"), F.col("size").alias("source_size"), "target")
    return mixed.join(known, F.col("source").eqNullSafe(F.col("__name"))).select("doc_id", "size", "source_size", "target", "copies")


def take_mix(docs: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` as often as ``mix_by_weight`` takes them; options are passed on.

    Rows that repeat an id are all taken as often as the most taken of them.
    """
    copies = mix_by_weight(docs, doc_id=doc_id, **options).groupBy(F.col("doc_id").alias("__id")).agg(F.max("copies").alias("__copies"))
    taken = docs.join(copies.where("__copies > 0"), F.col(doc_id).eqNullSafe(F.col("__id")))
    return taken.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies")))).select(*docs.columns)
