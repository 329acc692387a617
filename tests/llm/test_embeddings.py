import numpy as np

from strata.llm import embeddings
from strata.llm.embeddings import near_vectors


def brute(ids, vectors, least):
    usable = [v is not None and len(v) > 0 and all(x is not None and np.isfinite(x) for x in v) and any(v) for v in vectors]
    rows = [np.array(v, float) / np.linalg.norm(np.array(v, float)) if u else None for v, u in zip(vectors, usable)]
    links = {i: set() for i in ids}
    for a, x in zip(ids, rows):
        for b, y in zip(ids, rows):
            if a != b and x is not None and y is not None and x @ y >= least:
                links[a].add(b)
    out = []
    for i in ids:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        out.append((i, len(links[i]), min(seen), min(seen) == i))
    return sorted(out)


def test_equals_brute_force_also_over_many_tiles(spark, monkeypatch):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(30, 24))
    vectors = [(centres[i % 30] + rng.normal(size=24) * rng.choice([0.1, 0.3, 0.45])).astype(np.float32).tolist() for i in range(400)]
    vectors += [vectors[3]] * 5 + [[2 * x for x in vectors[3]], None, [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0, float("inf")] * 12]
    ids = rng.permutation(len(vectors)).tolist()
    table = spark.createDataFrame(list(zip(ids, vectors)), "vec_id long, embedding array<float>")
    want = brute(ids, vectors, 0.9)
    assert sorted(map(tuple, near_vectors(table).collect())) == want
    monkeypatch.setattr(embeddings, "TILE_ROWS", 60)
    assert sorted(map(tuple, near_vectors(table).collect())) == want
    assert near_vectors(table.limit(0)).count() == 0


def test_odd_lengths_and_extreme_numbers(spark):
    vectors = [[1.0, 1.0], [1.0, 1.0, 0.0, 0.0], [1.0, 1.0, 0.0], [2.0, 2.0], [1e-200, 1e-200], [5e-324], [1e300, 1e300], [3.0], []]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(table).collect()}
    assert got == {0: (3, 0), 1: (0, 1), 2: (0, 2), 3: (3, 0), 4: (3, 0), 5: (1, 5), 6: (3, 0), 7: (1, 5), 8: (0, 8)}
