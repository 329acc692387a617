"""The corpus operators applied to the tables of a folder, with compact results to compare."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontaminate, embeddings, filter_audit, jaccard, language, mixing, packing, passages, quality, secrets, url_filter


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document loses because an earlier one has the same 13 words, and a digest of the rest."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    kept = passages.remove_repeated_passages(docs)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL judged by host and path rules, else by its redirect and canonical aliases."""
    rules = spark.sql(
        "SELECT * FROM VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), "
        "('example.com', '/de/', 'block'), ('org', '/fr/', 'allow') AS rules(host, path, verdict)"
    )
    pages = _table(spark, folder, "pages")
    judged = url_filter.judge_urls(pages.select("page_id", "url"), rules, url_filter.redirect_links(pages))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, of which items, and whether that is too much."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.find_benchmark(docs, _table(spark, folder, "benchmark"))
    items = F.transform("matches", lambda m: m["item_id"])
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("matches").cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), "contaminated",
    )


def credential_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document: counts by pattern, and all places as text."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, words=secrets.common_words(docs)).drop("text")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"] != "password")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(places(base), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a third of them, by id, is never learned from."""
    docs = _table(spark, folder, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    model = language.fit(docs.where(~F.coalesce("held_out", F.lit(False))))
    found = language.identify(docs.select("doc_id", "held_out", "text"), model)
    return found.select("doc_id", "held_out", F.col("language").alias("lang_pred"), F.col("confidence").alias("score"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into 24 shards of near equal size; equal texts stay together, null and empty ones too."""
    docs = _table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("same_text"),
    )
    packed = packing.pack_shards(docs, 24, size="size", group="same_text", order="doc_id")
    return packed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def weighted_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of one and a half times all documents takes from each, sources weighing 3, 1, 2 in turn."""
    mixed = mixing.mix_by_weight(_table(spark, folder, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken"))


def similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by links of at least 0.9 between their sets of three-word shingles."""
    return jaccard.similar_documents(_table(spark, folder, "documents"), n=3, similarity=0.9)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Direct links and connected group of every vector at a cosine of 0.9 or more."""
    return embeddings.near_vectors(_table(spark, folder, "embeddings"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each language's documents, step by step, in every order."""
    return filter_audit.audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document, and whether it is kept, by a model learned from the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return quality.judge_quality(docs, quality.fit(docs, _table(spark, folder, "labels"))).drop("text")
