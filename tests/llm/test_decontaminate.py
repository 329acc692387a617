import random
import re

from strata.llm import decontaminate
from strata.llm.decontaminate import find_benchmark, remove_contaminated


def word_list(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def brute(rows, items, k):
    out = []
    for i, text in rows:
        w, hit, found = word_list(text), set(), {}
        for name, item in items:
            v = word_list(item)
            for b in range(max(1, len(v) - k + 1) if v else 0):
                part = v[b : b + k]
                for a in range(len(w) - len(part) + 1):
                    if w[a : a + len(part)] == part:
                        hit |= set(range(a, a + len(part)))
                        n = len(part)
                        while a + n < len(w) and b + n < len(v) and w[a + n] == v[b + n]:
                            n += 1
                        found[str(name)] = max(n, found.get(str(name), 0))
        out.append((i, len(w), len(hit), sorted(found.items()), bool(hit) and 20 * len(hit) >= len(w)))
    return sorted(out)


def rows_and_items():
    rng = random.Random(5)
    vocabulary = [*"abcdé", "The", "x9", "日本", "ünï"]
    some = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [(i, " ".join(some(rng.choice([1, 2, 5, 13, 14, 30])))) for i in range(4, 16)] + [(99, ""), (100, None), (101, "?!")]
    items.append((102, items[3][1]))
    rows = []
    for i in range(60):
        text = some(rng.randint(0, 60))
        if i % 3 == 0:
            text[5:5] = (rng.choice(items)[1] or "").split()
        rows.append((i, rng.choice([" ", "-", "\n", ". "]).join(text).upper()[: 10**6] if i % 2 else " ".join(text)))
    return rows + [(200, None), (201, ""), (202, "!!")], items


def collected(df):
    return sorted((r.doc_id, r.n_words, r.n_hit, [(m.item_id, m.length) for m in r.matches], r.contaminated) for r in df.collect())


def test_equals_brute_force_in_one_pass_and_in_several(documents, spark, monkeypatch):
    rows, items = rows_and_items()
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for window in (13, 4):
        want = brute(rows, items, window)
        assert collected(find_benchmark(documents(rows).repartition(3), benchmark, window=window)) == want
        monkeypatch.setattr(decontaminate, "BENCHMARK_BYTES", 100)
        assert collected(find_benchmark(documents(rows).repartition(3), benchmark, window=window)) == want
        monkeypatch.undo()


def test_removal_keeps_own_columns(documents, spark):
    benchmark = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "One, two: three!", "mine"), (2, "one two four", "kept"), (3, None, None)], "doc_id long, text string, hits string")
    left = remove_contaminated(docs, benchmark)
    assert sorted(map(tuple, left.collect())) == [(2, "one two four", "kept"), (3, None, None)]
    assert remove_contaminated(docs.limit(0), benchmark).count() == 0
    assert remove_contaminated(docs, benchmark.limit(0)).count() == 3
