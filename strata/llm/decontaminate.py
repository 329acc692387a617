"""Finds benchmark passages in training documents with suffix arrays over words."""

from __future__ import annotations

from collections import defaultdict
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.batches import add_columns, binary
from strata.llm.storage import materialise

#: Benchmark text searched for in one pass; a larger benchmark takes several passes.
BENCHMARK_BYTES = 32 << 20
#: Lower-cases A-Z and blanks every other ASCII character that is not a digit or a-z.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
_SPAN = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("stop", T.IntegerType())])
_MATCH = T.StructType([T.StructField("item_id", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("length", T.IntegerType())])
_FIELDS = [
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("hits", T.ArrayType(_SPAN)),
    T.StructField("matches", T.ArrayType(_MATCH)),
]


class Suffixes:
    """Every suffix of the benchmark's items, cut to one window, ready to be searched for."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.window, self.vocabulary = window, {}
        where: dict[tuple[int, ...], list[tuple[int, int]]] = defaultdict(list)
        self.names = [name for name, _ in items]
        for n, (_, text) in enumerate(items):
            codes = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in text.translate(_WORDS).split()]
            for i in range(max(1, len(codes) - window + 1) if codes else 0):
                where[tuple(codes[i : i + window])].append((n, i))
        self.lengths = np.array([len(w) for w in where], np.int64)
        owners = list(where.values())
        self.owner_counts = np.array([len(o) for o in owners], np.int64)
        self.owner_first = np.cumsum(self.owner_counts) - self.owner_counts
        self.owners = np.array([p for o in owners for p in o], np.int64).reshape(-1, 2)
        self.bits = max(1, len(self.vocabulary).bit_length())
        #: The fewest known words that must follow a word for a window to start at it.
        self.needed = np.full(len(self.vocabulary) + 1, np.iinfo(np.int64).max)
        for codes in where:
            self.needed[codes[0]] = min(self.needed[codes[0]], len(codes))
        table = np.zeros((len(where), window), np.int64)
        for i, codes in enumerate(where):
            table[i, : len(codes)] = codes
        self.low = self.keys(table.T)
        table[np.arange(window) >= self.lengths[:, None]] = (1 << self.bits) - 1
        self.high = self.keys(table.T)

    def keys(self, places) -> list[np.ndarray]:
        """Consecutive words packed into as few sortable numbers as hold them."""
        each, out = 63 // self.bits, []
        for i, column in enumerate(places):
            if i % each == 0:
                out.append(np.zeros(len(column), np.int64))
            out[-1] |= column << (self.bits * (each - 1 - i % each))
        return out


def _search(suffixes: list[np.ndarray], wanted: list[np.ndarray], after: bool) -> np.ndarray:
    """Binary search of all ``wanted`` keys at once: the place before, or after, equal suffixes."""
    low = np.zeros(len(wanted[0]), np.int64)
    high = np.full(len(wanted[0]), len(suffixes[0]))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        less, same = np.zeros(len(low), bool), np.ones(len(low), bool)
        for have, want in zip(suffixes, wanted, strict=True):
            value = have[np.minimum(middle, len(have) - 1)]
            less |= same & (value < want)
            same &= value == want
        less |= same & after
        low, high = np.where(open_ & less, middle + 1, low), np.where(open_ & ~less, middle, high)
    return low


def _spread(first: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges given by first and count: the range and the value of each member."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + first[owner]


def _find(texts: list[bytes], suffixes: Suffixes) -> tuple[np.ndarray, np.ndarray, np.ndarray, list]:
    """Start of each text in the shard's words, coverage of these words, and the longest matches."""
    window, get = suffixes.window, suffixes.vocabulary.get
    codes = []
    for text in texts:
        found = text.translate(_WORDS).split()
        codes += [np.fromiter(map(get, found, repeat(0)), np.int64, len(found)), np.zeros(1, np.int64)]
    sizes = np.array([len(c) + 1 for c in codes[::2]])
    base = np.cumsum(sizes) - sizes
    shard = np.concatenate([*codes, np.zeros(window, np.int64)])
    ends = np.flatnonzero(shard == 0)
    known = ends[np.cumsum(shard == 0) - (shard == 0)] - np.arange(len(shard))
    at = np.flatnonzero(known >= suffixes.needed[shard])  # no window starts anywhere else
    cover = np.zeros(len(shard), np.int64)
    if not len(at) or not len(suffixes.lengths):
        return base, sizes - 1, cover, []
    keys = suffixes.keys(shard[at + i] for i in range(window))
    order = np.lexsort(keys[::-1])  # the shard's suffix array
    keys = [k[order] for k in keys]
    low = _search(keys, suffixes.low, after=False)
    wanted, place = _spread(low, _search(keys, suffixes.high, after=True) - low)
    place = at[order[place]]
    length = suffixes.lengths[wanted]
    cover = np.cumsum(np.bincount(place, minlength=len(shard)) - np.bincount(place + length, minlength=len(shard))[: len(shard)])
    # Windows of one item that follow each other in both texts form one longer match.
    hit, owner = _spread(suffixes.owner_first[wanted], suffixes.owner_counts[wanted])
    item, inside = suffixes.owners[owner].T
    place, length = place[hit], length[hit]
    order = np.lexsort((place, place - inside, item))
    item, place, shift, length = item[order], place[order], (place - inside)[order], length[order]
    new = np.concatenate([[True], (np.diff(item) != 0) | (np.diff(shift) != 0) | (np.diff(place) != 1)]) if len(item) else np.zeros(0, bool)
    first, last = np.flatnonzero(new), np.flatnonzero(np.concatenate([new[1:], [True]])) if len(item) else new
    item, start, length = item[first], place[first], place[last] - place[first] + length[last]
    doc = np.searchsorted(base, start, side="right") - 1
    order = np.lexsort((start, -length, item, doc))
    doc, item, start, length = doc[order], item[order], start[order], length[order]
    best = np.concatenate([[True], (np.diff(doc) != 0) | (np.diff(item) != 0)]) if len(doc) else new
    return base, sizes - 1, cover, list(zip(*(x[best].tolist() for x in (doc, item, start - base[doc], length)), strict=True))


def _ranges(covered: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], covered, [0]]))).tolist()
    return [{"start": a, "stop": b} for a, b in zip(edges[::2], edges[1::2], strict=True)]


def _mark(docs: DataFrame, text: str, suffixes: Suffixes, earlier: bool) -> DataFrame:
    def compute(part: pa.RecordBatch) -> list[pa.Array]:
        base, sizes, cover, found = _find(binary(part[text]).to_pylist(), suffixes)
        marks = (cover > 0).astype(np.int8)
        matches: list[dict] = [{} for _ in base]
        if earlier:  # what the passes over other parts of the benchmark have found
            for i, (hits, old) in enumerate(zip(part["hits"].to_pylist(), part["matches"].to_pylist(), strict=True)):
                matches[i] = {m["item_id"]: m for m in old}
                for h in hits:
                    marks[base[i] + h["start"] : base[i] + h["stop"]] = 1
        for doc, item, start, length in found:
            name = suffixes.names[item]
            if name not in matches[doc] or matches[doc][name]["length"] < length:
                matches[doc][name] = {"item_id": name, "start": start, "length": length}
        total = np.concatenate([[0], np.cumsum(marks)])
        n_hit = total[base + sizes] - total[base]
        hits = [_ranges(marks[a : a + n]) if h else [] for a, n, h in zip(base.tolist(), sizes.tolist(), n_hit.tolist(), strict=True)]
        span = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
        match = pa.list_(pa.struct([("item_id", pa.string()), ("start", pa.int32()), ("length", pa.int32())]))
        return [pa.array(sizes), pa.array(n_hit), pa.array(hits, span), pa.array([[m[k] for k in sorted(m)] for m in matches], match)]

    return add_columns(docs, text, _FIELDS, compute)


def find_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = 13) -> DataFrame:
    """``docs`` with what they share with ``benchmark``, word for word.

    Words are runs of digits, letters a-z (A-Z are lower-cased) and non-ASCII characters.  Every
    slice of the documents is a shard with its own suffix array; each suffix of each item is looked
    up there by binary search over its first ``window`` words.  An item of fewer words must occur
    as a whole.  Adds ``n_words``, ``n_hit`` (words inside a match), ``hits`` (their ranges),
    ``matches`` (for each item found, sorted by id as text: start and length in words of its longest
    match) and ``contaminated`` (at least a twentieth of the words are hit); columns of these names
    are replaced.  A null text has no words; a null item id reads ``null``.  Documents stay where they
    are read: nothing is shuffled, however many share a passage.
    """
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("null")).alias("id"), F.coalesce(item_text, F.lit("")).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + total // BENCHMARK_BYTES
    for i in range(passes):
        some = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == i).collect()
        docs = _mark(docs, text, Suffixes([(r.id, r.text.encode()) for r in some], window), earlier=i > 0)
        if i + 1 < passes:
            docs = materialise(docs, "benchmark")
    return docs.withColumn("contaminated", F.expr("n_hit > 0 AND 20 * n_hit >= n_words"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents, with their own columns, that ``find_benchmark`` does not call contaminated."""
    added = {c: f"__own_{c}" for c in docs.columns if c in ("n_words", "n_hit", "hits", "matches", "contaminated")}
    clean = find_benchmark(docs.withColumnsRenamed(added), benchmark, text, **options).where("NOT contaminated")
    return clean.select(*(F.col(added.get(c, c)).alias(c) for c in docs.columns))
