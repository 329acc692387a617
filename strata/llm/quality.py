"""Quality rules: counts that every text is judged by, and a learned verdict on those that pass.

The verdict comes from a logistic regression over hashed words, word pairs and character n-grams,
trained on documents labelled as good or bad, with its probability calibrated on documents that it
was not trained on.  Texts are scored in Arrow batches; each text's result is its own, whatever
stands before or after it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.batches import add_columns, binary, mix, words

#: Texts of fewer words fail, whatever they say.
FEWEST_WORDS = 50
#: Per cent of the words that may lie in repeated three-word windows.
MOST_REPEATED = 50
#: Calibrated probability of being good from which on a text is kept.
KEEP_AT = 0.5
_SYMBOLS = b"#*$%&|<>"
_SPACES = b" \t\n\x0b\f\r"
_CHARACTERS = (2, 4)

_IS_SYMBOL, _IS_SPACE = np.zeros(256, bool), np.zeros(256, bool)
_IS_SYMBOL[list(_SYMBOLS)] = True
_IS_SPACE[list(_SPACES)] = True
_CONTINUES = (np.arange(256) & 0xC0) == 0x80  # bytes of a character after its first


@dataclass
class QualityModel:
    """A weight per feature bucket; ``slope`` and ``offset`` turn scores into probabilities."""

    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def probability(self, scores: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * scores + self.offset, -500, 500)))


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of ``values`` between each two neighbouring ``bounds``; 0 where there are none."""
    out = np.zeros(len(bounds) - 1, np.float64 if values.dtype.kind == "f" else np.int64)
    filled = np.diff(bounds) > 0
    if filled.any():
        out[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=out.dtype)
    return out


def _text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes in a row, and where each one starts and the last one ends."""
    parts = binary(texts).to_pylist()
    return np.frombuffer(b"".join(parts), np.uint8), np.concatenate([[0], np.cumsum([len(p) for p in parts], dtype=np.int64)])


def _runs(codes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of ``size`` codes within one text, and the bounds of each text's runs."""
    count = max(len(codes) - size + 1, 0)
    out = np.zeros(count, np.uint64)
    for i in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + count]
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    whole = text[:count] == text[size - 1 :]
    runs = np.maximum(np.diff(bounds) - size + 1, 0)
    return mix(out[whole]), np.concatenate([[0], np.cumsum(runs)])


def _features(texts: pa.Array, buckets: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per kind of feature: the bucket of every feature in order, and each text's bounds among them."""
    found = words(texts)
    hashes = found.hashes()
    data, bounds = _text_bytes(texts)
    kinds = [_runs(hashes, found.first, size) for size in (1, 2)]
    kinds += [_runs(data.astype(np.uint64), bounds, size) for size in _CHARACTERS]
    # Each kind has its own hash, so that a word does not share its bucket with a run of characters.
    return [((mix(codes + np.uint64(kind)) % np.uint64(buckets)).astype(np.int64), ends) for kind, (codes, ends) in enumerate(kinds)]


def _scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """The sum, over the kinds of features, of the average weight of a text's features."""
    total = np.zeros(len(texts))
    for codes, ends in _features(texts, len(weights)):
        total += _sums(weights[codes], ends) / np.maximum(np.diff(ends), 1)
    return total


def train(texts: list[str], good: list[bool], buckets: int = 1 << 18, epochs: int = 10, rate: float = 0.5, seed: int = 1) -> QualityModel:
    """Fits the weights by stochastic gradient descent; every fifth text only calibrates.

    Each class counts alike in training, and as often as it occurs in calibration.  Without texts of
    both classes there is nothing to learn, and every text counts as good.
    """
    target = np.array(good, bool)
    if target.all() or not target.any():
        return QualityModel(np.zeros(buckets), offset=np.inf)
    held = np.arange(len(texts)) % 5 == 4
    learn = np.flatnonzero(~held)
    bags = {}
    for i in learn:
        kinds = [codes for codes, _ in _features(pa.array([texts[i]]), buckets) if len(codes)]
        codes = np.concatenate(kinds) if kinds else np.zeros(0, np.int64)
        shares = np.concatenate([np.full(len(k), 1 / len(k)) for k in kinds]) if kinds else np.zeros(0)
        each, place = np.unique(codes, return_inverse=True)
        bags[i] = each, np.bincount(place, shares, len(each))
    weights, bias = np.zeros(buckets), 0.0
    balance = {side: 0.5 / max((target[learn] == side).mean(), 1e-9) for side in (True, False)}
    rng = np.random.default_rng(seed)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(learn):
            codes, shares = bags[i]
            z = weights[codes] @ shares + bias
            error = balance[bool(target[i])] * (1 / (1 + np.exp(-np.clip(z, -30, 30))) - target[i])
            bias -= step * 0.1 * error
            if len(codes):
                weights[codes] -= step * error * shares / (shares @ shares)  # the same pull for long and short texts
    calibrate = np.flatnonzero(held) if len({*target[held]}) == 2 else np.arange(len(texts))
    scores = np.concatenate([_scores(pa.array([texts[i]]), weights) for i in calibrate])
    return QualityModel(weights, *_calibrate(scores, target[calibrate]))


def _calibrate(scores: np.ndarray, good: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of the logistic curve that fits ``good`` best, by Newton's method.

    Targets are drawn in a little from 0 and 1, so that classes without overlap give a finite slope.
    """
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    centre, width = scores.mean(), scores.std() or 1.0
    x = np.stack([(scores - centre) / width, np.ones(len(scores))], axis=1)
    found = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ found, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        move = np.linalg.solve(curve, x.T @ (p - target) + 1e-3 * found)
        found -= np.clip(move, -2, 2)
    return float(found[0] / width), float(found[1] - found[0] * centre / width)


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", good: str = "quality", per_class: int = 2_000, longest: int = 20_000) -> QualityModel:
    """A model of at most about ``per_class`` different texts of each class (``good`` = 1 and 0 in ``labels``).

    Only this sample is bounded; it is picked by a hash of the text, so it is the same in every run, and
    copies of a text count once.  Documents with a null text or label, and texts over ``longest`` characters,
    are not learned from.  Labels are joined to hashes, and only the texts picked are read in full.
    """
    texts = docs.where(F.length(text).between(1, longest)).select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("same"))
    marks = labels.where(F.col(good).isin(0, 1)).select(F.col(doc_id).alias("id"), (F.col(good) == 1).alias("good"))
    rows = texts.join(marks, "id").groupBy("same", "good").agg(F.min("id").alias("id"))
    size = {r.good: r["count"] for r in rows.groupBy("good").count().collect()}
    place = F.shiftrightunsigned("same", 11) / F.lit(float(1 << 53))
    limit = F.when(F.col("good"), per_class / size.get(True, 1)).otherwise(per_class / size.get(False, 1))
    chosen = rows.where(place < limit).limit(4 * per_class).select("id", "good")
    picked = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id").select("text", "good").distinct().collect()
    picked.sort(key=lambda r: (r.text or "", r.good))
    order = np.random.default_rng(0).permutation(len(picked)).tolist()
    return train([picked[i].text for i in order], [picked[i].good for i in order])


def _repeated_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """How many words each text has, and how many lie in three-word windows that it holds twice or more."""
    found = words(texts)
    first, count = found.first, np.diff(found.first)
    windows, ends = _runs(found.hashes(), first, 3)
    owner = np.repeat(np.arange(len(count)), np.diff(ends))
    _, place, times = np.unique(mix(windows + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_inverse=True, return_counts=True)
    again = np.flatnonzero(times[place] > 1)
    start = first[owner[again]] + again - ends[owner[again]]
    covered = np.zeros(len(found.starts), bool)
    for i in range(3):
        covered[start + i] = True
    return count, _sums(covered, first)


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(_SPACES)]
    return len(lines) - len(set(lines))


def judge_quality(docs: DataFrame, model: QualityModel, text: str = "text", keep_at: float = KEEP_AT) -> DataFrame:
    """``docs`` with the counts below, ``base_failed``, ``quality`` (0 to 1) and ``kept``.

    * ``n_words``: words, separated by ASCII white space; ``word_chars``: characters in them;
    * ``n_symbols``: characters of ``#*$%&|<>``;
    * ``n_dup_lines``: lines that hold a word and equal an earlier line;
    * ``n_repeat_words``: words in three-word windows found twice or more in the text.

    A text fails the base rules with fewer than 50 words or with more than half of them repeated; it
    is then not kept, nor is one whose probability of being good is below ``keep_at``.  A null or empty
    text has no words.  Columns with the names above are replaced; equal texts get equal results.
    """

    def compute(part: pa.RecordBatch) -> list[pa.Array]:
        texts = part.column(part.schema.get_field_index(text))
        data, bounds = _text_bytes(texts)
        count, repeated = _repeated_words(texts)
        failed = (count < FEWEST_WORDS) | (100 * repeated > MOST_REPEATED * count)
        quality = model.probability(_scores(texts, model.weights))
        lines = [_repeated_lines(t) for t in binary(texts).to_pylist()]
        columns = [count, _sums(~(_IS_SPACE | _CONTINUES)[data], bounds), _sums(_IS_SYMBOL[data], bounds), lines, repeated]
        return [*(pa.array(c, pa.int64()) for c in columns), pa.array(failed), pa.array(quality), pa.array(~failed & (quality >= keep_at))]

    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    fields = [T.StructField(c, T.LongType()) for c in counts]
    fields += [T.StructField("base_failed", T.BooleanType()), T.StructField("quality", T.DoubleType()), T.StructField("kept", T.BooleanType())]
    return add_columns(docs, text, fields, compute)
