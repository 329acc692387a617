"""Arrow batches of text inside tasks: bounded slices, added columns, and words as arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from strata.shipping import ship

#: Text bytes worked on at once in a task; a longer single text is a slice of its own.
SLICE_BYTES = 2 << 20
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_UPPER_TO_LOWER = np.arange(256, dtype=np.uint8)
_UPPER_TO_LOWER[0x41:0x5B] += 0x20
#: A fixed random number for each byte value, and the odd factor between places of a word.
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACE_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def binary(column: pa.Array) -> pa.Array:
    """A text column as UTF-8 bytes with 64-bit offsets; null becomes empty."""
    return column.cast(pa.large_binary()).fill_null(b"")


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batch`` whose texts hold about ``limit`` bytes at most."""
    column = batch.column(batch.schema.get_field_index(text)).cast(pa.large_binary())
    ends = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    at = 0
    while at < batch.num_rows:
        stop = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, side="right")) - 1)
        yield batch.slice(at, stop - at)
        at = stop


def map_batches(df: DataFrame, make: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema) -> DataFrame:
    """``mapInArrow`` with this package's code sent along to the workers."""
    ship(__name__.partition(".")[0])
    return df.mapInArrow(make, schema)


def add_columns(df: DataFrame, text: str, fields: list[T.StructField], compute: Callable[[pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """``df`` with ``fields`` computed slice by slice; a column of the same name is replaced."""
    from pyspark.sql.pandas.types import to_arrow_schema

    names = {f.name for f in fields}
    kept = [f.name for f in df.schema if f.name not in names]
    schema = T.StructType([f for f in df.schema if f.name not in names] + fields)
    types = [f.type for f in to_arrow_schema(T.StructType(fields))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                made = [a if a.type == t else a.cast(t) for a, t in zip(compute(part), types, strict=True)]
                old = [part.column(part.schema.get_field_index(n)) for n in kept]
                yield pa.RecordBatch.from_arrays(old + made, names=kept + [f.name for f in fields])

    return map_batches(df, run, schema)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers so that near ones differ in all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """The words of several texts, split at ASCII white space, in order.

    ``starts`` and ``ends`` are byte positions in ``data``; the words of text ``i`` are
    ``first[i]`` up to ``first[i + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """A 64-bit hash for each word; ``fold_case`` lower-cases A-Z first."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        data = self.data[self.starts[0] :]
        starts = self.starts - self.starts[0]
        spans = np.diff(np.append(starts, len(data)))
        place = np.arange(len(data)) - np.repeat(starts, spans)
        factors = np.multiply.accumulate(np.full(int(spans.max()) + 1, _PLACE_FACTOR))
        codes = _BYTE_CODES[_UPPER_TO_LOWER] if fold_case else _BYTE_CODES
        codes = np.where(_SPACE, np.uint64(0), codes)
        factors = factors[place]
        factors *= codes[data]
        return mix(np.add.reduceat(factors, starts))


def words(texts: pa.Array) -> Words:
    """Words ``[^\\x20\\x09-\\x0D]+`` of each text; null has none."""
    column = binary(texts)
    bounds = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    raw = column.buffers()[2] if len(column) else None
    data = np.frombuffer(raw, dtype=np.uint8)[bounds[0] : bounds[-1]] if raw is not None else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    space = _SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    before = np.concatenate([[True], space[:-1]]) if len(data) else space
    after = np.concatenate([space[1:], [True]]) if len(data) else space
    starts = np.flatnonzero(~space & (before | edge[:-1]))
    ends = np.flatnonzero(~space & (after | edge[1:])) + 1
    return Words(data, starts, ends, np.searchsorted(starts, bounds))
