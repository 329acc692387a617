"""Rows that a join would drop are left out before it, and none that it needs."""

from pyspark.sql import functions as F

from strata.llm import jaccard
from strata.operators.prefilter import likely_in


def test_rows_with_a_wanted_key_stay_and_most_others_go(spark):
    rows = spark.range(200_000).select(F.when(F.col("id") % 10 != 3, F.col("id")).alias("id"), F.col("id").alias("a.b"))
    kept = likely_in(rows, rows.where("id % 100 = 7").unionByName(rows.where("id IS NULL")), "id")
    assert kept.columns == rows.columns
    assert kept.where("id % 100 = 7").count() == 2_000
    assert kept.count() < 2_100
    assert likely_in(rows, rows.limit(0), "id").isEmpty()


def test_texts_without_candidates_are_not_moved_to_be_compared(spark, monkeypatch):
    compared = []

    def seen(rows, keys, key):
        compared.append(likely_in(rows, keys, key))
        return compared[-1]

    monkeypatch.setattr(jaccard, "likely_in", seen)
    text = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(40)), lambda i: F.hash(i, F.greatest("id", F.lit(2)))))
    docs = spark.range(1_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") == 1, F.concat(text, F.lit(" more"))).otherwise(text).alias("text"))
    found = jaccard.similar_documents(docs, n=3, similarity=0.9)
    assert found.where("component_id < doc_id").count() == 2
    assert compared[0].count() < 10
