"""Finds credentials in texts, by pattern and by how many guesses a value would take."""

from __future__ import annotations

import re
from functools import lru_cache
from math import log10

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.batches import add_columns
from strata.llm.storage import materialise

#: Kinds of findings, in the order in which findings with one start are listed.
KINDS = ("assign", "access", "hex", "password")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
#: A value named as a credential, also in prose ("the password is ...").
_CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)|pwd|secret|token|api_?key|credentials?)["']?\s{0,3}[\x20\t]*(?:\bis\b|[:=])\s{0,3}[\x20\t]*["']?([^\s"'<>,;]{6,})""",
    re.IGNORECASE | re.ASCII,
)
_HINTS = ("pass", "pwd", "secret", "token", "api", "credential")
_DATE = re.compile(r"(?:19|20)\d\d(?:[-/._]?(?:0[1-9]|1[0-2])(?:[-/._]?(?:0[1-9]|[12]\d|3[01]))?)?|(?:0[1-9]|[12]\d|3[01])[-/._]?(?:0[1-9]|1[0-2])[-/._]?(?:19|20)\d\d")
#: Words that guessers try first, most frequent first.
COMMON_WORDS = (
    "password", "admin", "welcome", "qwerty", "letmein", "login", "master", "dragon", "monkey", "love",
    "sunshine", "princess", "football", "baseball", "shadow", "secret", "token", "changeme", "default", "example",
    "test", "user", "root", "guest", "hello", "summer", "winter", "spring", "autumn", "your",
    "my", "key", "api", "pass", "word", "here", "none", "null", "true", "false",
    "placeholder", "sample", "demo", "dummy", "temp", "new", "old", "the", "and", "insert",
)
#: Whole words of letters; what has digits or signs in it may be a credential itself.
_WORD = r"(?<![^\s\p{Punct}])\p{L}{3,24}(?![^\s\p{Punct}])"
#: Rows of a common keyboard, for runs of neighbouring keys.
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")
_KEY = {key: (x, y) for y, row in enumerate(KEY_ROWS) for x, key in enumerate(row)}
#: Digits and signs that stand for letters in passwords.
_LEET = str.maketrans("@430157$", "aaeoists")


def _classes(value: str) -> float:
    """How many characters brute force would try for each place of ``value``."""
    sizes = ((str.isdigit, 10), (str.islower, 26), (str.isupper, 26), (lambda c: not c.isalnum(), 33))
    return max(10, sum(size for test, size in sizes if any(map(test, value))))


def _near(a: str, b: str) -> bool:
    (ax, ay), (bx, by) = _KEY.get(a, (-9, -9)), _KEY.get(b, (99, 99))
    return a != b and abs(ax - bx) <= 1 and abs(ay - by) <= 1


def guess_cost(value: str, words: dict[str, int]) -> float:
    """The decimal logarithm of the guesses that the cheapest way to build ``value`` takes.

    Dynamic programming over the ends of segments: a segment is a listed word (its rank, doubled
    for capitals or swapped digits), a date, one character repeated, a walk over neighbouring keys,
    or a single character found by brute force.  Long runs cost one step, so the time is in
    proportion to the length of the value.
    """
    folded = value.lower()
    plain = folded.translate(_LEET)
    longest = max(map(len, words), default=0)
    brute = log10(_classes(value))
    dates = {}
    for m in _DATE.finditer(value):
        dates[m.end()] = m.start()
    best = [0.0]
    repeat = walk = 0  # where the run that holds the current character starts
    turns = 0
    for end in range(1, len(value) + 1):
        i = end - 1
        if i and value[i] != value[i - 1]:
            repeat = i
        if i and not _near(folded[i - 1], folded[i]):
            walk, turns = i, 0
        elif i - walk >= 2 and _step(folded, i) != _step(folded, i - 1):
            turns += 1
        cost = best[i] + brute
        if end - repeat >= 3:
            cost = min(cost, best[repeat] + brute + log10(end - repeat))
        if end - walk >= 4:
            cost = min(cost, best[walk] + log10(len(_KEY) * (end - walk)) + turns * log10(8))
        if end in dates:
            cost = min(cost, best[dates[end]] + log10(366 * 100))
        for start in range(max(0, end - longest), end - 1):
            for text, penalty in ((folded[start:end], 0.0), (plain[start:end], 0.3)):
                if rank := words.get(text):
                    changed = penalty + (0.3 if value[start:end] != folded[start:end] else 0.0)
                    cost = min(cost, best[start] + log10(rank + 1) + changed)
        best.append(cost)
    return best[-1]


def _step(keys: str, i: int) -> tuple[int, int]:
    (ax, ay), (bx, by) = _KEY[keys[i - 1]], _KEY[keys[i]]
    return bx - ax, by - ay


def find_spans(text: str, words: dict[str, int], hard: float) -> list[tuple[int, int, int]]:
    """(start, kind as its place in ``KINDS``, end) of every finding, sorted."""
    found = [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)] if "AKIA" in text else []
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    low = text.lower()
    if any(h in low for h in _HINTS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
        found += [(m.start(1), 3, m.end(1)) for m in _CONTEXT.finditer(text) if guess_cost(m[1], words) >= hard]
    return sorted(found)


def common_words(docs: DataFrame, text: str = "text", most: int = 100_000) -> tuple[str, ...]:
    """The words a guesser tries, in order: ``COMMON_WORDS``, then the ``most`` frequent ones of ``docs``.

    Words of 3 to 24 letters are ranked by the number of documents that have them, ties by the
    alphabet; those tied at the limit are left out together, so that only the list itself is collected.
    Values in credential context do not count, so a leaked password does not become a word
    by being copied.  100,000 words cover everyday language, and a rarer one would cost about as
    much as a few characters found by brute force.
    """
    plain = F.regexp_replace(F.lower(text), "(?i)" + _CONTEXT.pattern, " ")
    found = docs.select(F.explode(F.array_distinct(F.regexp_extract_all(plain, F.lit(_WORD), F.lit(0)))).alias("word"))
    counts = materialise(found.groupBy("word").agg(F.count(F.lit(1)).alias("docs")), "word-counts")
    tied = counts.groupBy("docs").agg(F.count(F.lit(1)).alias("words")).collect()
    room, least = most, float("inf")
    for r in sorted(tied, key=lambda r: -r.docs):
        room -= r.words
        if room < 0:
            break
        least = r.docs
    top = sorted(counts.where(F.col("docs") >= F.lit(least)).collect(), key=lambda r: (-r.docs, r.word))
    return tuple(dict.fromkeys((*COMMON_WORDS, *(r.word for r in top))))


@lru_cache(maxsize=4)
def _ranked(words: tuple[str, ...]) -> dict[str, int]:
    return {w: i for i, w in reversed(list(enumerate(words, 1)))}


def find_secrets(docs: DataFrame, text: str = "text", words: tuple[str, ...] = COMMON_WORDS, hard: float = 10.0) -> DataFrame:
    """``docs`` with ``secrets``: kind, start and end (code points, end exclusive) of each finding.

    ``assign``: a value of 12 characters or more assigned to a credential's name.  ``access``: an
    access key id.  ``hex``: 16 or more lower-case hex digits.  ``password``: a value in credential
    context that takes 10 to the power ``hard`` guesses or more, which tells real credentials from
    placeholders such as ``changeme2024``.  ``words`` are the words a guesser tries, in order; those
    of ``common_words`` also keep ordinary words after a credential's name from being reported.
    Findings of different kinds may overlap.  A null text has none; a column ``secrets`` is replaced.
    """
    span = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])

    def compute(part: pa.RecordBatch) -> list[pa.Array]:
        ranks = _ranked(words)
        found = [find_spans(t or "", ranks, hard) for t in part[text].to_pylist()]
        flat = [s for spans in found for s in spans]
        offsets = [0]
        for spans in found:
            offsets.append(offsets[-1] + len(spans))
        structs = pa.StructArray.from_arrays(
            [pa.array([KINDS[k] for _, k, _ in flat], pa.string()), pa.array([a for a, _, _ in flat], pa.int32()), pa.array([b for _, _, b in flat], pa.int32())],
            names=["kind", "start", "end"],
        )
        return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs)]

    return add_columns(docs, text, [T.StructField("secrets", T.ArrayType(span))], compute)
