import random
import re

from strata.llm import jaccard
from strata.llm.jaccard import keep_one_of_each, similar_documents


def shingle_set(text, n):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    w = re.findall(r"[^\x20\x09-\x0D]+", low)
    return {tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


def brute(rows, n, percent):
    sets = {i: shingle_set(t, n) for i, t in rows}
    top = {i: i for i in sets}

    def find(i):
        while top[i] != i:
            i = top[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                top[y] = x
    return sorted((i, len(sets[i]), find(i)) for i in ids)


def texts():
    rng = random.Random(6)
    word = lambda: rng.choice("abcdefghij") + rng.choice("klmnopé") + rng.choice("qrst")
    rows = []
    for _ in range(25):
        base = [word() for _ in range(rng.choice([1, 2, 3, 9, 12, 40, 150, 400]))]
        for _ in range(rng.choice([1, 1, 2, 12])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, len(base) // 25])):
                copy[rng.randrange(len(copy))] = word()
            rows.append(rng.choice([" ", "\n"]).join(copy).replace("a", "A" if rng.random() < 0.3 else "a"))
    rng.shuffle(rows)
    return list(enumerate(rows)) + [(900, None), (901, ""), (902, " \t"), (903, "x"), (904, "X")]


def test_equals_brute_force_also_over_many_tiles(documents, monkeypatch):
    rows = texts()
    for n, percent in ((3, 90), (5, 80)):
        want = brute(rows, n, percent)
        assert sorted(map(tuple, similar_documents(documents(rows).repartition(4), n=n, similarity=percent / 100).collect())) == want
    monkeypatch.setattr(jaccard, "TILE_ROWS", 4)
    assert sorted(map(tuple, similar_documents(documents(rows), n=n, similarity=0.8).collect())) == want


def test_copies_sent_grow_with_a_group_not_its_square(spark, documents, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_ROWS", 40)
    sent = {}

    def counted(tiles):
        return lambda *given: sent.setdefault(tiles.__name__, []).append(tiles(*given).count()) or tiles(*given)

    monkeypatch.setattr(jaccard, "_first_tiles", counted(jaccard._first_tiles))
    monkeypatch.setattr(jaccard, "_second_tiles", counted(jaccard._second_tiles))
    base = [f"w{i}" for i in range(200)]
    for count in (200, 800):
        rows = [(i, " ".join(base[:100] + [f"x{i}"] + base[101:])) for i in range(count)]
        assert {r.component_id for r in similar_documents(documents(rows)).collect()} == {0}
    first, second = sent["_first_tiles"], sent["_second_tiles"]
    assert first[0] < 2 * 200 and first[1] < 2 * 800 and second == [0, 0]


def test_one_of_each_is_kept(spark):
    rows = [(3, "a b c d e f", 1), (1, "a b c d e f", 2), (None, "a b c d e f", 3), (7, None, 4), (1, "a b c d e f", 5), (8, "other words", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_shingles int")
    assert sorted(r.n_shingles for r in keep_one_of_each(docs).collect()) == [2, 3, 4, 5, 6]
    assert keep_one_of_each(docs.limit(0)).count() == 0
