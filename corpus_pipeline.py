"""Prepares a corpus of documents for training: known languages, one of each near-duplicate
group, no benchmark text, sources mixed by weight, and shards of near equal size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontaminate, jaccard, language, mixing, packing
from strata.llm.storage import materialise

#: Text bytes of a finished shard.
SHARD_BYTES = 64 << 20


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language a classifier, learned from the labelled ones, is certain enough of."""
    named = docs.withColumnsRenamed({c: f"__own_{c}" for c in ("language", "confidence", "accepted") if c in docs.columns})
    found = language.identify(named, language.fit(docs)).where("accepted").drop("language", "confidence", "accepted")
    return found.toDF(*(c.removeprefix("__own_") for c in found.columns)).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 0.8 or more of its five-word shingles."""
    return jaccard.keep_one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth lies in benchmark passages."""
    return decontaminate.remove_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or sampled so that the sources reach their target sizes."""
    return mixing.take_mix(docs)


def sharded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their shard and their place in it; copies of a text share a shard."""
    sized = docs.withColumns({"__bytes": F.coalesce(F.octet_length("text"), F.lit(0)) + 8, "__text": F.xxhash64(F.coalesce("text", F.lit("")))})
    total = sized.agg(F.sum("__bytes")).first()[0] or 0
    return packing.pack_shards(sized, max(1, -(-total // SHARD_BYTES)), "__bytes", "__text", "doc_id").drop("__bytes", "__text")


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("benchmark", without_benchmark),
    ("mix", mixed_sources),
    ("shards", sharded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``, each written before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, folder), f"corpus-{name}")
    return docs
