"""How five text filters interact: what each removes, and would have removed, in every order.

Each document fails some of the filters; all that an order needs to know is how many documents fail
which set of them.  Spark counts these sets per part of the corpus.  A walk through all subsets of the
filters, in Gray code so that each step switches one filter on or off, then finds how many documents
survive each subset, and every step of every order is the difference of two subsets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.batches import add_columns, binary, map_batches

#: The filters: short texts, repetitive ones, those in capitals, those with symbols, and copies.
FILTERS = "ABCDE"
FEWEST_WORDS = 200
#: Per cent of the words that must be distinct, and of the characters that may be capitals.
LEAST_DISTINCT, MOST_CAPITALS = 50, 3
_CAPITALS, _SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
_MEASURES = ("docs", "good", "toxic")
_COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def _fails(text: bytes, characters: int) -> int:
    """The filters A to D that a text fails, one bit each."""
    words = text.split()  # bytes split at ASCII white space only
    rules = (
        len(words) < FEWEST_WORDS,
        100 * len(set(words)) < LEAST_DISTINCT * len(words),
        100 * (len(text) - len(text.translate(None, _CAPITALS))) > MOST_CAPITALS * characters,
        len(text.translate(None, _SYMBOLS)) < len(text),
    )
    return sum(failed << bit for bit, failed in enumerate(rules))


def failure_sets(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per ``part`` (language) and ``fails`` (bits of :data:`FILTERS`): ``docs``, ``good``, ``toxic``.

    ``docs`` has doc_id, text and lang; ``labels`` has doc_id, quality and toxic, and a document counts as
    good or toxic if any of its labels says 1.  A null text is empty, and a null language is the part "".
    A text is a copy if a smaller doc_id has the same one, in whatever part; rows with one doc_id are
    no copies of each other, and neither is a row without doc_id.
    """
    narrow = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = batch.column(batch.schema.get_field_index("text"))
        return [pa.array([_fails(t, len(t.decode())) for t in binary(texts).to_pylist()], pa.int32())]

    marked = add_columns(narrow.withColumn("same", F.sha2("text", 256)), "text", [T.StructField("fails", T.IntegerType())], compute).drop("text")
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    known = marked.join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])
    # Copies of a text fail alike, so their rows are added up before any text's rows meet.
    kind = ["same", "part", "fails", "good", "toxic", F.isnull("doc_id").alias("nameless")]
    rows = known.groupBy("doc_id", *kind).agg(F.count(F.lit(1)).alias("docs"))
    kind[-1] = "nameless"
    texts = rows.groupBy(*kind).agg(F.min(F.struct("doc_id", "docs")).alias("first"), F.sum("docs").alias("docs"))
    least = F.min("first.doc_id").over(Window.partitionBy("same"))
    original = F.when(F.col("nameless"), F.col("docs")).when(F.col("first.doc_id") == least, F.col("first.docs")).otherwise(0)
    split = F.array(
        F.struct(F.col("fails").alias("fails"), F.col("original").alias("docs")),
        F.struct((F.col("fails") + (1 << FILTERS.index("E"))).alias("fails"), (F.col("docs") - F.col("original")).alias("docs")),
    )
    cells = texts.withColumn("original", original).select("part", "good", "toxic", F.inline(split))
    count = lambda name: F.sum(F.when(F.col(name), F.col("docs")).otherwise(0)).alias(name)
    return cells.groupBy("part", "fails").agg(F.sum("docs").alias("total"), count("good"), count("toxic")).withColumnRenamed("total", "docs")


def survivors(cells: np.ndarray) -> np.ndarray:
    """What is left of ``cells`` (one row per failure set) after each subset of the filters.

    Only one filter is switched per step.  Each cell counts the active filters that it fails, and enters or
    leaves the running totals when that count leaves or reaches zero.
    """
    sets = np.arange(len(cells))
    failing = np.zeros(len(cells), np.int64)
    left = np.zeros_like(cells)
    running, active = cells.sum(axis=0), 0
    left[0] = running
    for step in range(1, len(cells)):
        subset = step ^ (step >> 1)
        switched = subset ^ active
        hit = (sets & switched) > 0
        if subset & switched:
            running = running - cells[hit & (failing == 0)].sum(axis=0)
            failing[hit] += 1
        else:
            failing[hit] -= 1
            running = running + cells[hit & (failing == 0)].sum(axis=0)
        left[subset], active = running, subset
    return left


def _orders(cells: np.ndarray) -> Iterator[tuple]:
    """``filter_order``, ``step`` and the counts of every step of every order."""
    left = survivors(cells)
    every = len(cells) - 1
    removed_in_all = dict.fromkeys(FILTERS, 0)
    rows = []
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            bit = 1 << FILTERS.index(name)
            after = before | bit
            removed, good, toxic = (left[before] - left[after]).tolist()
            failing = int(left[0, 0] - left[bit, 0])
            alone = int(left[every ^ bit, 0] - left[every, 0])
            removed_in_all[name] += removed
            rows.append((name, ("".join(order), step, int(left[after, 0]), removed, failing - removed, alone, good, toxic)))
            before = after
    for name, row in rows:
        yield *row, removed_in_all[name]


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part of the corpus, order of the filters and step in it.

    Counts of documents: ``kept`` after the step, ``removed`` by it, ``redundant`` (failing its filter, but
    removed before), ``unique_fails`` (failing no other filter), ``good_lost`` and ``toxic_lost`` (removed by
    it and labelled so), and ``shapley``: what its filter removes, added up over all orders.  An empty table
    has no parts and gives no rows.  See :func:`failure_sets` for the columns read, nulls and copies.
    """
    cell = F.struct("fails", *_MEASURES)
    parts = failure_sets(docs, labels).groupBy("part").agg(F.collect_list(cell).alias("cells"))
    schema = T.StructType([T.StructField("part", T.StringType()), T.StructField("filter_order", T.StringType()), T.StructField("step", T.IntegerType())])
    schema = T.StructType(schema.fields + [T.StructField(c, T.LongType()) for c in _COUNTS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                cells = np.zeros((1 << len(FILTERS), len(_MEASURES)), np.int64)
                for c in part["cells"]:
                    cells[c["fails"]] = [c[m] for m in _MEASURES]
                columns = [list(c) for c in zip(*_orders(cells))]
                kinds = [pa.string(), pa.int32()] + [pa.int64()] * len(_COUNTS)
                arrays = [pa.array([part["part"]] * len(columns[0]), pa.string())] + [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return map_batches(parts, run, schema)
