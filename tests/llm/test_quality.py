import re
from collections import Counter

from pyspark.sql import functions as F

from strata.llm import quality

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")


def by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    seen, repeated = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(covered), failed


def test_counts_match_a_plain_count(spark, documents, data_root):
    odd = [None, "", " \t\n", "a", "a b c a b c", "x x x x", "é ü 日本 # é ü 日本", "l\nl\n l\n\n\nl", "no break space a\x0bb\x1cc", "same words here\n" * 40, "long " * 300_000 + "end"]
    docs = documents(list(enumerate(odd * 2)))
    model = quality.QualityModel(quality.np.zeros(8))
    got = quality.judge_quality(docs, model).collect()
    assert len(got) == len(odd) * 2
    assert all(tuple(r[c] for c in COUNTS) == by_hand(r.text) for r in got)
    real = quality.judge_quality(spark.read.parquet(str(data_root / "odd" / "documents.parquet")), model).collect()
    assert all(tuple(r[c] for c in COUNTS) == by_hand(r.text) for r in real)
    assert quality.judge_quality(docs.limit(0), model).count() == 0


def test_held_out_labels_and_independence(spark, data_root):
    folder = data_root / "sf0.1"
    labels = spark.read.parquet(str(folder / "labels.parquet"))
    docs = spark.read.parquet(str(folder / "documents.parquet")).join(labels, "doc_id")
    held = F.xxhash64("text") % 4 == 0
    model = quality.fit(docs.where(~held).drop("quality"), labels)
    judged = quality.judge_quality(docs.where(held).withColumnRenamed("quality", "label"), model)
    right = {r.label: r.right for r in judged.where("NOT base_failed").groupBy("label").agg(F.avg((F.col("kept") == (F.col("label") == 1)).cast("int")).alias("right")).collect()}
    assert right[1] > 0.98 and right[0] > 0.9
    texts = quality.pa.array([r.text for r in docs.limit(60).collect()] + ["", "a", "ab c"])
    together = quality._scores(texts, model.weights)
    alone = [quality._scores(texts[i : i + 1], model.weights)[0] for i in range(len(texts))]
    assert quality.np.allclose(together, alone, rtol=0, atol=1e-12)


def test_without_both_classes_every_text_is_good(spark):
    rows = spark.createDataFrame([(1, "word " * 10, 1), (2, None, 0), (3, "text", None)], "doc_id long, text string, quality int")
    model = quality.fit(rows, rows)
    distinct = " ".join(f"w{i}" for i in range(60))
    got = quality.judge_quality(spark.createDataFrame([(distinct,), ("few words",)], "text string"), model).collect()
    assert [(r.base_failed, r.kept) for r in got] == [(False, True), (True, False)]
    assert quality.fit(rows.limit(0), rows).probability(quality.np.zeros(1))[0] == 1
