import re
from itertools import permutations

import numpy as np

from strata.llm import filter_audit

DOCS = "doc_id long, text string, lang string, extra string"
LABELS = "doc_id long, quality int, toxic int"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def by_hand(docs, labels):
    """Applies the filters to the documents one after the other, in every order."""
    good = {i for i, q, _ in labels if q == 1}
    toxic = {i for i, _, t in labels if t == 1}
    known = []
    for i, text, lang, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        copy = i is not None and any(j is not None and j < i and (other or "") == text for j, other, *_ in docs)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": copy}
        known.append((lang or "", i, {f for f, failed in fails.items() if failed}))
    out = {}
    for part in {p for p, *_ in known}:
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = [(i, fails) for p, i, fails in known if p == part]
            everyone = left
            for step, name in enumerate(order, 1):
                gone = [i for i, fails in left if name in fails]
                left = [d for d in left if name not in d[1]]
                shapley[name] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in f for _, f in everyone) - len(gone), sum(f == {name} for _, f in everyone),
                    sum(i in good for i in gone), sum(i in toxic for i in gone), 0]
        for (p, order, step), row in out.items():
            if p == part:
                row[-1] = shapley[order[step - 1]]
    return out


def audited(spark, docs, labels):
    found = filter_audit.audit_filters(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS)).collect()
    out = {(r.part, r.filter_order, r.step): [r[c] for c in COUNTS] for r in found}
    assert len(out) == len(found)
    return out


def test_every_order_matches_filtering_one_by_one(spark):
    rng = np.random.default_rng(3)
    fine = " ".join(f"w{i}" for i in range(220))
    texts = [None, "", fine, fine + " #", fine.upper(), "same " * 250, "Few Words", "same " * 250 + "$ UP" * 90, fine + "  é", fine]
    langs = ["en", "de", None, ""]
    docs = [(i, texts[rng.integers(len(texts))], langs[rng.integers(4)], "own") for i in range(150)]
    docs += [docs[5], docs[5], (None, fine, "en", "own"), (None, fine, "fr", "own")]
    labels = [(i, int(rng.integers(2)), int(rng.integers(2))) for i in range(0, 150, 2)] + [(1, None, None), (999, 1, 1)]
    assert audited(spark, docs, labels) == by_hand(docs, labels)


def test_a_very_long_text_and_an_empty_table(spark):
    docs = [(1, "word " * 400_000, "en", None), (2, " ".join(map(str, range(200_000))), "en", None)]
    assert audited(spark, docs, []) == by_hand(docs, [])
    assert audited(spark, [], []) == {}


def test_survivors_of_every_subset():
    cells = np.random.default_rng(1).integers(0, 9, (32, 3))
    left = filter_audit.survivors(cells)
    for subset in range(32):
        assert (left[subset] == sum(cells[s] for s in range(32) if not s & subset)).all()
