from pyspark.sql import functions as F

from strata.llm import language


def test_held_out_accuracy_and_odd_rows(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet"))
    held = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.fit(docs.where(~held))
    found = language.identify(docs.where(held), model)
    right = found.agg(F.avg((F.col("language") == F.col("lang")).cast("int")), F.avg(F.col("accepted").cast("int"))).first()
    assert right[0] > 0.98 and right[1] > 0.99
    odd = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "12 !! 34", "x"), (4, "the and of " * 9, "x")], "doc_id long, text string, language string")
    got = {r.doc_id: (r.language, r.accepted) for r in language.identify(odd, model).collect()}
    assert got == {1: ("und", False), 2: ("und", False), 3: ("und", False), 4: ("en", True)}


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, "en")], "doc_id long, text string, lang string")
    got = language.identify(docs, language.fit(docs)).collect()
    assert [(r.language, r.accepted) for r in got] == [("und", True), ("und", False)]
    assert language.identify(docs.limit(0), language.fit(docs.limit(0))).count() == 0


def test_copies_do_not_shrink_the_sample(spark):
    rows = [("the same words again", "en")] * 3000 + [(f"some other words of text {'abcdefghij'[i % 10] * 3} {'klmnopqrst'[i // 10] * 3}", "en") for i in range(100)]
    rows += [(f"und noch ein satz {'abcdefghij'[i % 10] * 3} {'klmnopqrst'[i // 10] * 3}", "de") for i in range(100)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    model = language.fit(docs, per_language=50)
    assert model.languages == ["de", "en"]
    found = language.identify(docs.distinct(), model)
    assert found.where("language = lang").count() == 201


def test_languages_never_learned_are_rejected(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet")).where("length(text) > 200")
    for known in (["en"], ["de", "en"]):
        found = language.identify(docs, language.fit(docs.where(F.col("lang").isin(known))))
        kept = {r.known: r.kept for r in found.groupBy(F.col("lang").isin(known).alias("known")).agg(F.avg(F.col("accepted").cast("int")).alias("kept")).collect()}
        assert kept[True] > 0.98 and kept[False] < 0.02


def test_a_text_gets_the_same_result_alone_and_between_others(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet"))
    model = language.fit(docs)
    whole = [(r.text or "").encode() for r in docs.select("text").limit(300).collect()]
    texts = [part for t in whole for part in (t, t.split(b" ")[0], t[:1], b"")] + [b"a", b"12", b"word " * 300_000]
    measure = lambda some: language._measure(some, model.scores, model.seen)
    together, backwards = measure(texts), measure(texts[::-1])
    for i, text in enumerate(texts):
        means, share = measure([text])
        for got in ((together[0][i], together[1][i]), (backwards[0][-1 - i], backwards[1][-1 - i])):
            assert language.np.allclose(got[0], means[0], rtol=0, atol=1e-12) and got[1] == share[0]
