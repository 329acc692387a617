"""Removes passages that an earlier document already has, word for word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.batches import add_columns, binary, map_batches, mix, slices, words
from strata.shipping import ship

#: Text bytes whose windows meet in one bucket, on average.
BUCKET_BYTES = 2 << 20
#: Text bytes whose runs are sent together; more of them compress better.
SHIPPED_BYTES = 4 << 20
#: Minimisers that may count as frequent, and runs among which a task looks for them.
MOST_FREQUENT, LOT = 1_000_000, 4_000_000
#: Repeated runs that a task remembers from one slice to the next.
REMEMBERED = 200_000
_PACKED = "bucket long, runs long, size long, texts binary, ids binary, starts binary, counts binary"
_SPANS = "id long, start long, stop long"


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    have = 1
    while have * 2 <= width:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    return np.minimum(values[: len(values) - (width - have)], values[width - have :]) if have < width else values


def _minimisers(hashes: np.ndarray, window: int, anchor: int) -> np.ndarray:
    """The smallest hash of ``anchor`` consecutive words in each window."""
    grams = hashes[: len(hashes) - anchor + 1].copy()
    for i in range(1, anchor):
        grams = mix(grams * np.uint64(3) + hashes[i : len(hashes) - anchor + 1 + i])
    return sliding_min(grams, window - anchor + 1)


def _longer(window: int, anchor: int) -> int:
    """The anchor for windows whose minimiser is frequent."""
    return min(window, 2 * anchor + 1)


def _runs(first: np.ndarray, hashes: np.ndarray, window: int, anchor: int, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of windows and minimiser of each run of windows that share one.

    A window whose minimiser is ``frequent`` goes by that of a longer anchor, and if this is frequent
    too, by all its words.  Either depends on the window's words alone, so equal windows still meet.
    """
    lowest = _minimisers(hashes, window, anchor)
    for longer in (_longer(window, anchor), window):
        common = np.isin(lowest, frequent)
        if common.any():
            lowest = np.where(common, _minimisers(hashes, window, longer), lowest)
    left = np.repeat(first[1:], np.diff(first)) - np.arange(len(hashes))
    at = np.flatnonzero(left >= window)
    if not len(at):
        return at, at, at.astype(np.uint64)
    value = lowest[at]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 1) | (value[1:] != value[:-1])]))
    # a text that ends where the next one starts also breaks a run
    return at[new], np.diff(np.append(new, len(at))), value[new]


def _count(window: int, anchor: int, share: float):
    """Minimisers that hold ``share`` or more of a lot's runs, and how many text bytes that stands for."""

    def tell(lot: list[np.ndarray], size: int) -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(lot), return_counts=True)
        part = counts / max(1, counts.sum())
        return pa.RecordBatch.from_arrays([pa.array(values[part >= share].view(np.int64)), pa.array(part[part >= share] * size)], names=["value", "size"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lots: dict[int, list[np.ndarray]] = {anchor: [], _longer(window, anchor): []}
        runs = size = 0
        for batch in batches:
            for part in slices(batch, "text", SHIPPED_BYTES):
                found = words(part.column(0))
                if len(found.starts) < window:
                    continue
                hashes = found.hashes()
                for length, lot in lots.items():
                    lot.append(_runs(found.first, hashes, window, length, np.zeros(0, np.uint64))[2])
                    runs = max(runs, sum(map(len, lot)))
                size += len(found.data)
                if runs >= LOT:
                    yield from [tell(lot, size) for lot in lots.values()]
                    lots, runs, size = {length: [] for length in lots}, 0, 0
        if size:
            yield from [tell(lot, size) for lot in lots.values()]

    return count


def frequent_minimisers(texts: DataFrame, window: int, anchor: int, total: int, buckets: int) -> np.ndarray:
    """Minimisers whose windows would overfill a bucket, for both anchors, sorted.

    All texts are counted.  A minimiser with twice a bucket's share of the runs is always found, since
    it has at least one share in lots that tell of it; at most ``MOST_FREQUENT`` of an anchor can be.
    """
    share = max(1 / buckets, 1 / MOST_FREQUENT)
    found = map_batches(texts, _count(window, anchor, share), "value long, size double")
    rows = found.groupBy("value").agg(F.sum("size").alias("size")).where(F.col("size") >= share * total).select("value").toPandas()
    return np.sort(rows["value"].to_numpy(np.int64).view(np.uint64))


def _pack(window: int, anchor: int, buckets: int, frequent: np.ndarray):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        for batch in batches:
            for part in slices(batch, "text", SHIPPED_BYTES):
                yield from _pack_slice(part, window, anchor, buckets, frequent, known)

    return pack


def _compress(data: bytes) -> bytes:
    return pa.Codec("zstd", compression_level=3).compress(data, asbytes=True)


def _squeeze(numbers: np.ndarray) -> bytes:
    """Whole numbers as compressed steps from one to the next, byte planes apart."""
    steps = np.diff(numbers.astype(np.int64), prepend=0)
    return _compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes())


def _expand(packed: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 8 * count, codec="zstd", asbytes=True), np.uint8)
    return np.cumsum(np.ascontiguousarray(planes.reshape(8, -1).T).view(np.int64).ravel())


def _pack_slice(
    part: pa.RecordBatch, window: int, anchor: int, buckets: int, frequent: np.ndarray, known: dict[bytes, int]
) -> Iterator[pa.RecordBatch]:
    """The slice's runs as one row per bucket, and runs that the task itself settles.

    ``known`` holds the smallest id so far of runs that earlier slices of the task repeated.
    """
    part = part.take(pa.compute.sort_indices(part.column(0)))  # smaller ids first
    found = words(part.column(1))
    if len(found.starts) < window:
        return
    start, windows, value = _runs(found.first, found.hashes(), window, anchor, frequent)
    doc = np.searchsorted(found.first, start, side="right") - 1
    ids, offset = part.column(0).to_numpy()[doc], start - found.first[doc]
    data = found.data.tobytes()
    lows, highs = found.starts[start].tolist(), found.ends[start + windows + window - 2].tolist() if len(start) else []
    texts = [data[a:b] for a, b in zip(lows, highs, strict=True)]
    seen: dict[bytes, int] = {}
    # A run that a document with a smaller id has as well is settled here and not sent.
    settled = np.fromiter((min(seen.setdefault(t, i), known.get(t, i)) < i for t, i in zip(texts, ids.tolist(), strict=True)), bool, len(texts))
    if len(known) > REMEMBERED:
        known.clear()  # costs a few more runs sent, no result
    for i in np.flatnonzero(settled).tolist():
        known[texts[i]] = min(seen[texts[i]], known.get(texts[i], seen[texts[i]]))
    bucket = (mix(value + np.uint64(1)) % np.uint64(buckets)).astype(np.int64)
    order = np.lexsort((bucket, settled))
    order = order[: len(order) - int(settled.sum())]
    cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    rows = []
    for a, b in zip(cuts, np.append(cuts[1:], len(order)), strict=True):
        mine = order[a:b]
        text = b" ".join([texts[i] for i in mine.tolist()])
        rows.append((int(bucket[mine[0]]), len(text), _compress(text), mine))
    done = np.flatnonzero(settled)
    if len(done):
        rows.append((int(ids[done[0]]) % buckets, 0, None, done))
    yield pa.RecordBatch.from_arrays(
        [
            pa.array([r[0] for r in rows], pa.int64()),
            pa.array([len(r[3]) for r in rows], pa.int64()),
            pa.array([r[1] for r in rows], pa.int64()),
            pa.array([r[2] for r in rows], pa.binary()),
            *(pa.array([_squeeze(a[r[3]]) for r in rows], pa.binary()) for a in (ids, offset, windows)),
        ],
        names=["bucket", "runs", "size", "texts", "ids", "starts", "counts"],
    )


def sequence_numbers(codes: np.ndarray, length: int) -> np.ndarray:
    """A number for every ``length`` consecutive codes, equal only for equal sequences."""
    have = 1
    while have < length:
        step = min(have, length - have)
        codes = codes.astype(np.int64)
        codes = pd.factorize(codes[:-step] * (int(codes.max()) + 1) + codes[step:])[0]
        have += step
    return codes


def _covered(window: int):
    """Spans of a bucket's windows that also start in a document with a smaller id."""

    def covered(bucket: pa.Table) -> pa.Table:
        sizes, runs = bucket["size"].to_pylist(), bucket["runs"].to_pylist()

        def numbers(name: str, sent: bool) -> np.ndarray:
            parts = [_expand(x, n) for x, n, s in zip(bucket[name].to_pylist(), runs, sizes, strict=True) if (s > 0) == sent]
            return np.concatenate([np.zeros(0, np.int64), *parts])

        ids, starts, counts = (numbers(n, False) for n in ("ids", "starts", "counts"))
        spans = [(ids, starts, starts + counts + window - 1)]
        ids, starts, counts = (numbers(n, True) for n in ("ids", "starts", "counts"))
        if len(ids):
            tokens: list[bytes] = []
            for text, size in zip(bucket["texts"], sizes, strict=True):
                if size:
                    tokens += pa.decompress(text.as_buffer(), size, codec="zstd", asbytes=True).split()
            codes = pa.array(tokens, pa.binary()).dictionary_encode().indices.to_numpy()
            del tokens
            lengths = counts + window - 1
            base = np.cumsum(lengths) - lengths
            run = np.repeat(np.arange(len(ids)), counts)
            inner = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
            key, doc = sequence_numbers(codes, window)[base[run] + inner], ids[run]
            order = np.lexsort((doc, key))
            head = np.concatenate([[True], np.diff(key[order]) != 0])
            earliest = doc[order][head][np.cumsum(head) - 1]
            hit = np.zeros(len(run), dtype=bool)
            hit[order] = doc[order] > earliest
            at = np.flatnonzero(hit)
            if len(at):
                new = np.concatenate([[True], (np.diff(at) != 1) | (np.diff(run[at]) != 0)])
                last = np.concatenate([new[1:], [True]])
                a, b = at[new], at[last]
                spans.append((ids[run[a]], starts[run[a]] + inner[a], starts[run[b]] + inner[b] + window))
        return pa.table(dict(zip(("id", "start", "stop"), (np.concatenate(x) for x in zip(*spans, strict=True)), strict=True)))

    return covered


def repeated_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 13, anchor: int = 3) -> DataFrame:
    """``id``, ``start``, ``stop``: word ranges whose windows a smaller id has as well.

    Windows of ``window`` consecutive words are grouped in runs that share a minimiser (the
    smallest hash of ``anchor`` consecutive words), so that a run travels as one string to the
    bucket of its minimiser and equal windows always meet there.  In a bucket, windows are
    numbered exactly by their words and sorted with their documents.  Copies within a task are
    settled before the shuffle, so a passage that most documents share reaches its bucket a few
    times per task.  Everyday phrases would gather a share of the whole corpus in one bucket, so
    windows with a frequent minimiser are spread by a longer one, or by all their words.
    """
    ship(__name__.partition(".")[0])
    source = docs.where(F.col(text).isNotNull()).select(F.coalesce(F.col(doc_id).cast("long"), F.lit(-(1 << 63))).alias("id"), F.col(text).alias("text"))
    total = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(64, total // BUCKET_BYTES)
    frequent = frequent_minimisers(source.select("text"), window, anchor, total, buckets)
    packed = map_batches(source, _pack(window, anchor, buckets, frequent), _PACKED)
    return packed.groupBy("bucket").applyInArrow(_covered(window), _SPANS)


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 13, anchor: int = 3) -> DataFrame:
    """``docs`` without words that lie in a window which a document with a smaller id also has.

    Adds ``n_words`` and ``n_removed`` and replaces the text by the words kept, joined by one
    space; columns of these names are replaced.  Words are split at ASCII white space.  All
    windows are judged on the input.  A null or empty text, or one shorter than a window, loses
    nothing; a null text stays null.  A null id counts as the smallest.  Rows that repeat an id
    count as one document and lose the same word ranges.
    """
    spans = repeated_spans(docs, doc_id, text, window, anchor)
    spans = spans.groupBy(F.col("id").alias("__id")).agg(F.collect_list(F.struct("start", "stop")).alias("__spans"))
    joined = docs.withColumn("__id", F.coalesce(F.col(doc_id).cast("long"), F.lit(-(1 << 63)))).join(spans, "__id", "left").drop("__id")

    def keep(part: pa.RecordBatch) -> list[pa.Array]:
        texts, spans = binary(part[text]), part["__spans"]
        counts, removed, out = [], [], []
        for body, ranges in zip(texts, spans, strict=True):
            tokens = body.as_buffer().to_pybytes().split()
            counts.append(len(tokens))
            if ranges.is_valid:
                gone = np.zeros(len(tokens) + 1, dtype=np.int64)
                flat = ranges.values
                at, to = (np.minimum(flat.field(i).to_numpy(), len(tokens)) for i in (0, 1))
                np.add.at(gone, at, 1)
                np.add.at(gone, to, -1)
                mask = np.cumsum(gone[:-1]) == 0
                tokens = [tokens[i] for i in np.flatnonzero(mask).tolist()]
            removed.append(counts[-1] - len(tokens))
            out.append(b" ".join(tokens))
        kept = pa.array(out, pa.large_binary()).cast(pa.large_string())
        return [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.compute.if_else(part[text].is_valid(), kept, None)]

    fields = [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField(text, T.StringType())]
    return add_columns(joined, text, fields, keep).drop("__spans").select(*dict.fromkeys([*docs.columns, "n_words", "n_removed"]))
