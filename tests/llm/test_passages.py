import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from strata.llm import passages as module
from strata.llm.batches import words
from strata.llm.passages import remove_repeated_passages


def brute(rows, k):
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = defaultdict(lambda: float("inf"))
    for i, w in words:
        for a in range(len(w) - k + 1):
            first[tuple(w[a : a + k])] = min(i, first[tuple(w[a : a + k])])
    out = []
    for i, w in words:
        gone = {x for a in range(len(w) - k + 1) if first[tuple(w[a : a + k])] < i for x in range(a, a + k)}
        out.append((i, len(w), len(gone), " ".join(x for n, x in enumerate(w) if n not in gone)))
    return sorted(out)


@pytest.mark.parametrize("sizes", [None, (300, 1000), (300, 5)])
def test_equals_brute_force(documents, monkeypatch, sizes):
    if sizes:  # several slices in each task
        monkeypatch.setattr(module, "SHIPPED_BYTES", sizes[0])
        monkeypatch.setattr(module, "REMEMBERED", sizes[1])
    rng = random.Random(3)
    vocabulary = [*"abcdefg", "the", "é ö", " x", "longword" * 9]
    passages = [[rng.choice(vocabulary) for _ in range(rng.randint(3, 40))] for _ in range(12)]
    rows = []
    for i in range(220):
        text = []
        for _ in range(rng.randint(0, 5)):
            text += rng.choice(passages) if rng.random() < 0.6 else [rng.choice(vocabulary) for _ in range(rng.randint(1, 30))]
        rows.append((i * 7 % 220, rng.choice([" ", "\n", "  \t", "\x0b"]).join(text)))
    rows += [(1000, None), (1001, ""), (1002, " \n "), (1003, "a " * 40), (1004, "a " * 40), (1005, "a " * 13)]
    for window, anchor in ((13, 3), (4, 2)):
        got = remove_repeated_passages(documents(rows).repartition(5), window=window, anchor=anchor)
        assert sorted((r.doc_id, r.n_words, r.n_removed, r.text or "") for r in got.collect()) == brute(rows, window)


@pytest.mark.parametrize("shared", [3, 8, 12])
def test_everyday_phrase_is_spread_over_buckets(documents, shared):
    """Texts that have fewer words than a window in common do not all meet in one group."""
    rng = random.Random(5)
    other = lambda: " ".join(f"w{rng.randrange(10**6)}" for _ in range(12))
    phrases = [" ".join(f"p{i}{j}" for i in range(shared)) for j in range(2)]
    texts = [f"{other()} {phrases[i % 2]} {other()}" for i in range(1600)]
    rows = list(enumerate(texts + texts[::40]))

    def largest(frequent):
        """The share of all runs that the largest group holds."""
        found = words(pa.array(texts))
        runs = module._runs(found.first, found.hashes(), 13, 3, frequent)[2]
        return Counter(runs.tolist()).most_common(1)[0][1] / len(runs)

    frequent = module.frequent_minimisers(documents(rows).select("text"), 13, 3, sum(map(len, texts)), 64)
    assert largest(np.zeros(0, np.uint64)) > 2 / 64
    assert largest(frequent) <= 2 / 64
    got = remove_repeated_passages(documents(rows))
    assert sorted((r.doc_id, r.n_words, r.n_removed, r.text or "") for r in got.collect()) == brute(rows, 13)


def test_odd_rows(documents, spark):
    assert remove_repeated_passages(documents([])).count() == 0
    copies = spark.createDataFrame([(None, "w " * 20, 5), (3, "w " * 20, 6), (3, "w " * 20, 6), (4, None, 7)], "doc_id long, text string, n_words int")
    got = {(r.doc_id, r.n_words, r.n_removed, r.text) for r in remove_repeated_passages(copies).collect()}
    assert got == {(None, 20, 0, " ".join("w" * 20)), (3, 20, 20, ""), (4, 0, 0, None)}
