"""Language identification with averaged hashed subword embeddings and a linear softmax."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.batches import add_columns, binary

#: Lower-cases A-Z; every other ASCII character that is no letter separates words.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))
_SIZES = (3, 4)
UNKNOWN = "und"
#: Buckets in which the subwords seen in training are remembered, finer than those with scores.
_FINE = 1 << 22
#: Share of the calibration texts that each measure of ``accepted`` may turn away.
_STRAY = 0.005
#: A prediction of at least this confidence is never rejected for its confidence.
_SURE = 0.9


@dataclass
class LanguageModel:
    """Scores per subword bucket and language, with the temperature and floors of calibration.

    ``seen`` has a bit for each fine bucket with a subword of the training texts, and ``familiar`` is
    the least share of such subwords in a text that is accepted.
    """

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    floor: float = 0.0
    seen: np.ndarray | None = None
    familiar: float = 0.0

    def probabilities(self, means: np.ndarray) -> np.ndarray:
        z = (means + self.bias) / self.temperature
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)


def _subwords(texts: list[bytes], buckets: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Where each text starts, and the bucket of the subword at each byte (``buckets``: none).

    The blank before a text is its own, so that its first subword counts for it; no subword reaches from
    one text into the next.
    """
    data = np.frombuffer(b" ".join([b"", *texts, b" " * max(_SIZES)]).translate(_LETTERS), np.uint8)
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    out, letter = [], data != 32
    for size in _SIZES:
        count = len(data) - size + 1
        code, whole = np.zeros(count, np.uint32), np.ones(count, bool)
        for i in range(size):
            code = code * np.uint32(0x01000193) ^ data[i : i + count]
            if 0 < i < size - 1:
                whole &= letter[i : i + count]  # only the ends may be a word's edge
        code = ((code * np.uint32(0x9E3779B1)) >> np.uint32(8)) % np.uint32(buckets)
        out.append(np.where(whole, code, np.uint32(buckets)))
    return np.cumsum(sizes) - sizes, out


def _measure(texts: list[bytes], scores: np.ndarray, seen: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """The average score of each text's subwords, by language, and the share of them that is ``seen``."""
    starts, found = _subwords(texts, _FINE)
    total = np.zeros((len(texts), scores.shape[1]))
    count, known = np.zeros(len(texts)), np.zeros(len(texts))
    for fine in found:
        whole = fine < _FINE
        count += np.add.reduceat(whole.astype(np.int64), starts)
        if seen is not None:
            bits = np.append(seen, np.uint8(0))[fine >> 3] >> (fine & 7).astype(np.uint8) & 1
            known += np.add.reduceat(bits.astype(np.int64), starts)
        codes = np.where(whole, fine % np.uint32(len(scores)), np.uint32(len(scores)))
        for k in range(scores.shape[1]):
            total[:, k] += np.add.reduceat(np.append(scores[:, k], 0)[codes], starts)
    share = np.ones(len(texts)) if seen is None else np.where(count > 0, known / np.maximum(count, 1), 1.0)
    return total / np.maximum(count, 1)[:, None], share


def train(texts: list[bytes], labels: list[str], buckets: int = 1 << 15, dimensions: int = 16, epochs: int = 6, rate: float = 0.5, seed: int = 1) -> LanguageModel:
    """Fits embeddings and softmax by stochastic gradient descent; every fifth text calibrates.

    The temperature minimises the log loss of the calibration texts.  Two floors follow from those
    predicted correctly, by a low quantile, so that single odd texts do not set them: that of the
    confidence, 0.9 at most, and that of the share of subwords seen in training, which leaves room for
    twice as many unseen ones.  The second also tells texts in languages that were never learned,
    however certain the choice among the known ones is.
    """
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    target = np.array([languages.index(x) for x in labels], np.int64)
    vectors = rng.normal(0, 0.1, (buckets, dimensions))
    weights, bias = np.zeros((dimensions, len(languages))), np.zeros(len(languages))
    held = np.arange(len(texts)) % 5 == 4
    bags = []
    for text in texts:
        codes = np.concatenate([c for c in _subwords([text], buckets)[1]])
        bags.append(np.unique(codes[codes < buckets], return_counts=True))
    learn = np.flatnonzero(~held)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(learn):
            codes, counts = bags[i]
            if not len(codes):
                continue
            share = counts / counts.sum()
            mean = share @ vectors[codes]
            z = mean @ weights + bias
            error = np.exp(z - z.max())
            error /= error.sum()
            error[target[i]] -= 1
            back = weights @ error
            weights -= step * np.outer(mean, error)
            bias -= step * error
            vectors[codes] -= step * len(codes) * share[:, None] * back  # each subword moves as if alone, on average
    model = LanguageModel(languages, (vectors @ weights).astype(np.float32), bias)
    if held.any():
        fine = np.zeros(_FINE + 1, bool)
        for i in learn:
            for codes in _subwords([texts[i]], _FINE)[1]:
                fine[codes] = True
        model.seen = np.packbits(fine[:_FINE], bitorder="little")
        measured = [_measure([texts[i]], model.scores, model.seen) for i in np.flatnonzero(held)]
        means, share = (np.concatenate(m) for m in zip(*measured, strict=True))
        loss = {}
        for temperature in np.geomspace(0.1, 20, 40):
            model.temperature = float(temperature)
            loss[model.temperature] = -np.log(model.probabilities(means)[np.arange(len(means)), target[held]] + 1e-12).mean()
        model.temperature = min(loss, key=loss.get)
        certain = model.probabilities(means)
        right = certain.argmax(axis=1) == target[held]
        if right.any():
            model.floor = min(_SURE, float(np.quantile(certain.max(axis=1)[right], _STRAY)))
            model.familiar = max(0.0, 1 - 2 * (1 - float(np.quantile(share[right], _STRAY))))
    return model


def fit(labelled: DataFrame, text: str = "text", language: str = "lang", per_language: int = 600, longest: int = 20_000) -> LanguageModel:
    """A model of at most about ``per_language`` texts of each language, none over ``longest`` characters.

    The sample is picked by a hash of the text, so it is the same in every run, and copies of a text
    count once, in it and in the size of a language, so that a text repeated many times does not crowd
    out others.  Rows with a null
    text or language are left out.  Without any labelled text, the model calls every text ``und`` and
    accepts it if it has letters.
    """
    rows = labelled.where(F.col(language).isNotNull() & F.length(text).between(1, longest)).select(F.col(language).alias("language"), F.col(text).alias("text"))
    texts = rows.groupBy("language").agg(F.count_distinct(F.xxhash64("text")).alias("texts"))
    share = {r.language: per_language / r.texts for r in texts.collect()}
    if not share:
        return LanguageModel([UNKNOWN], np.zeros((1, 1), np.float32), np.zeros(1))
    limit = F.element_at(F.create_map(*(F.lit(x) for pair in share.items() for x in pair)), F.col("language"))
    place = F.shiftrightunsigned(F.xxhash64("text"), 11) / F.lit(float(1 << 53))
    picked = rows.where(place < limit).distinct().limit(2 * per_language * len(share)).collect()
    picked.sort(key=lambda r: (r.text, r.language))
    order = np.random.default_rng(0).permutation(len(picked)).tolist()
    return train([picked[i].text.encode() for i in order], [picked[i].language for i in order])


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``language``, ``confidence`` (0 to 1) and ``accepted``.

    Whole texts are read.  A text that is null or has no letter is ``und`` with confidence 0 and not
    accepted, as are predictions below the model's calibrated confidence and texts with too few of the
    subwords seen in training; both keep their language.
    Columns of these names are replaced.
    """

    def compute(part: pa.RecordBatch) -> list[pa.Array]:
        means, share = _measure(binary(part[text]).to_pylist(), model.scores, model.seen)
        certain = model.probabilities(means)
        lettered = np.array([any(map(str.isalpha, t or "")) for t in part[text].to_pylist()])
        best = certain.max(axis=1) * lettered
        names = np.where(lettered, np.array(model.languages, object)[certain.argmax(axis=1)], UNKNOWN)
        return [pa.array(names.tolist(), pa.string()), pa.array(best), pa.array(lettered & (best >= model.floor) & (share >= model.familiar))]

    fields = [T.StructField("language", T.StringType()), T.StructField("confidence", T.DoubleType()), T.StructField("accepted", T.BooleanType())]
    return add_columns(docs, text, fields, compute)
