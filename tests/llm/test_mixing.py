import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from strata.llm.mixing import HALF_WEIGHT, mix_by_weight, mix_sources, take_mix


def wanted(sizes, weights, share, most):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, goal, full = share * sum(sizes.values()), {}, set()
    while len(full) < len(names):
        rest = [s for s in names if s not in full]
        goal |= {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        over = [s for s in rest if goal[s] >= most * sizes[s]]
        if not over:
            break
        for s in over:
            goal[s] = most * sizes[s]
            left -= goal[s]
            full.add(s)
    return goal


def test_targets_and_taken_words(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["a", "b", "b", "b", "c", "é", "Z", None]), "w " * int(rng.paretovariate(1.1) * 5 % 900)) for i in range(3000)]
    rows += [(9000, "tiny", "one"), (9001, "b", None), (9002, "empty", " "), (None, "c", "some words here")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = mix_by_weight(docs).collect()
    assert len(got) == len(rows)
    source, sizes, taken, goal = {r[0]: r[1] for r in rows}, defaultdict(int), defaultdict(int), {}
    for r in got:
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.copies * r.size
        goal[source[r.doc_id]] = r.target
        assert 0 <= r.copies <= 2
    want = wanted(sizes, (3, 1, 2), 1.5, 2)
    for s in sizes:
        assert goal[s] == pytest.approx(want[s])
        assert taken[s] == pytest.approx(want[s], rel=0.005, abs=1)
    again = mix_by_weight(docs.repartition(7)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_documents_that_do_not_fit_are_passed_over(spark):
    # In each source one document is longer than what the sample may take, at another place of the ranking.
    rows = [(1000 * s + i, f"s{s:02}", 50 if i else 30_000) for s in range(12) for i in range(1000)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long")
    goals = spark.createDataFrame([(f"s{s:02}", 79_950, 95_940.0) for s in range(12)], "source string, size long, target double")
    taken = mix_sources(sized, goals, "doc_id", "source", "size").groupBy("source").agg(F.sum(F.col("copies") * F.col("size"))).collect()
    assert len(taken) == 12 and all(95_940 - 50 < words <= 95_940 for _, words in taken)


def test_rows_are_taken_as_often_as_planned(spark):
    docs = spark.createDataFrame([(i, f"s{i % 3}", "x y z", i) for i in range(90)] + [(None, None, None, 1)], "doc_id long, source string, text string, size int")
    mixed = take_mix(docs)
    assert mixed.columns == docs.columns
    assert 3 * mixed.count() == pytest.approx(1.5 * 270, abs=6)
    assert take_mix(docs.limit(0)).count() == 0


def test_long_documents_are_included_as_often_as_planned(spark):
    # Every source holds the same sizes, so each is one more draw of the same sample.
    sizes, draws = [50] * 1000 + [500] * 1000 + [2000] * 500, 24
    mean = sum(n * n / (n + HALF_WEIGHT) for n in sizes) / sum(sizes)
    docs = spark.range(draws * len(sizes)).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.floor(F.col("id") / len(sizes))).alias("source"),
        F.element_at(F.array(*map(F.lit, sizes)), (F.col("id") % len(sizes) + 1).cast("int")).alias("size"),
    )
    for part in (0.3, 0.8):
        goals = spark.createDataFrame([(f"s{s}", sum(sizes), (1 + part) * sum(sizes)) for s in range(draws)], "source string, size long, target double")
        found = dict(mix_sources(docs, goals, "doc_id", "source", "size").groupBy("size").agg(F.avg("copies")).collect())
        for n in set(sizes):
            assert found[n] - 1 == pytest.approx(part + min(part, 1 - part) * (n / (n + HALF_WEIGHT) - mean), abs=0.03)
        assert found[2000] > found[500] + 0.03 and found[500] > found[50] + 0.03
