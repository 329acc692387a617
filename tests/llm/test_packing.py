import random

from pyspark.sql import functions as F

from strata.llm.packing import Gaps, balanced, best_fit, pack_shards


def test_gaps_returns_the_tightest():
    rng, gaps, plain = random.Random(1), Gaps(), []
    gaps.LEAF = 4
    for i in range(3000):
        if rng.random() < 0.6:
            gap = (rng.randint(0, 50), i)
            gaps.add(*gap)
            plain.append(gap)
        else:
            size = rng.randint(1, 60)
            want = min((g for g in plain if g[0] >= size), default=None)
            assert gaps.take(size) == want
            if want:
                plain.remove(want)


def test_best_fit_respects_capacity():
    rng = random.Random(2)
    sizes = [rng.randint(1, 70) for _ in range(400)]
    bins = best_fit(sizes, 100)
    totals = [sum(s for s, b in zip(sizes, bins) if b == k) for k in range(max(bins) + 1)]
    assert max(totals) <= 100 and len(totals) <= 1.03 * sum(sizes) / 100 + 1
    assert best_fit([6, 5, 4, 3, 2], 10) == [0, 1, 0, 1, 1]
    assert max(balanced(sizes, 7)) == 6 and balanced([], 3) == []


def check(rows, shards, spark):
    packed = pack_shards(spark.createDataFrame(rows, "doc_id long, size long, same long, shard string"), shards, "size", "same", "doc_id").collect()
    assert sorted((r.doc_id or -1, r.size or 0) for r in packed) == sorted((r[0] or -1, r[1] or 0) for r in rows)
    for shard in {r.shard for r in packed}:
        assert 0 <= shard < shards
        assert sorted(r.slot for r in packed if r.shard == shard) == list(range(sum(r.shard == shard for r in packed)))
    return packed


def test_groups_stay_together_and_sizes_are_near_equal(spark):
    rng = random.Random(3)
    rows = [(i, rng.randint(1, 100), rng.randint(0, 700), "old") for i in range(4000)] + [(None, None, None, None), (5, 10, 5, None), (5, 10, 5, None)]
    packed = check(rows, 5, spark)
    for same in {r.same for r in packed}:
        assert len({r.shard for r in packed if r.same == same}) == 1
    totals = [sum(r.size or 0 for r in packed if r.shard == k) for k in range(5)]
    assert max(totals) < 1.02 * min(totals)


def test_only_a_group_over_a_shard_is_split(spark):
    rows = [(i, 10, 0 if i < 1500 else i, "") for i in range(3000)]
    packed = check(rows, 6, spark)
    totals = [sum(r.size for r in packed if r.shard == k) for k in range(6)]
    assert max(totals) < 1.1 * min(totals)
    assert check([], 3, spark) == [] and len(check([(1, 5, 1, "")], 3, spark)) == 1


def test_slots_do_not_depend_on_partitions(spark):
    rows = spark.range(500).select(F.col("id").alias("doc_id"), (F.col("id") % 37).alias("size"), (F.col("id") % 101).alias("same"))
    once, again = (sorted(map(tuple, pack_shards(rows.repartition(n), 4, "size", "same", "doc_id").collect())) for n in (1, 7))
    assert once == again


def test_null_and_zero_are_two_groups(spark):
    rows = [(i, 10, None if i < 100 else 0, "") for i in range(200)]
    packed = check(rows, 2, spark)
    assert len({(r.same, r.shard) for r in packed}) == 2 == len({r.shard for r in packed})
