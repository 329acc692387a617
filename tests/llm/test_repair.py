import re
from itertools import product

import numpy as np

from strata.llm import repair

TURNS = "conv_id long, turn long, role string, text string, copies string"
PROPER = re.compile("(s?(ua)+)?")


def by_hand(rows):
    """Faults of a conversation, and its cheapest repair found by trying ever more expensive edits."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    count, seen, faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0), set(), []
    for _, role, text in rows:
        last = text.rstrip(" \t\n\x0b\f\r")[-1:]
        fault = "blank" if not last else "duplicate" if (role, text) in seen else "" if last in ".!?" else "truncated"
        seen.add((role, text))
        faults.append(fault)
        if fault:
            count[fault] += 1
    numbers = {t for t, *_ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    # All ways to edit each turn, with up to two insertions before each and at the end.
    best = None
    inserts = [[("I", 3, r, "") for r in roles] for n in range(3) for roles in product(("user", "assistant"), repeat=n)]
    partial = {"": (0, "", ())}
    for (_, role, text), fault in zip(rows, faults):
        edits = [("D", 4, None, None)]
        if fault in ("", "truncated"):
            more = 3 * (fault == "truncated")
            edits += [("K", more, role, text), ("R", 3 + more, "user", text), ("R", 3 + more, "assistant", text)]
        partial = extend(extend(partial, inserts), [[e] for e in edits])
    partial = extend(partial, inserts)
    for form, (cost, edits, turns) in partial.items():
        if PROPER.fullmatch(form) and (best is None or (cost, edits) < best[:2]):
            best = cost, edits, turns
    return (gaps, count["blank"], count["duplicate"], count["truncated"], illegal, best[0], best[1]), list(best[2])


def extend(partial, steps):
    """Partial repairs with one more step each; of equal role sequences only the cheapest stays."""
    out = {}
    for form, (cost, edits, turns) in partial.items():
        for step in steps:
            roles = form + "".join(r[0] for _, _, r, _ in step if r is not None)
            if not re.fullmatch("s?(ua)*u?", roles):
                continue
            value = cost + sum(s[1] for s in step), edits + "".join(s[0] for s in step), turns + tuple((r, t) for _, _, r, t in step if r is not None)
            if roles not in out or value[:2] < out[roles][:2]:
                out[roles] = value
    return out


def repaired(spark, conversations):
    """Runs the repair on invented conversations, and groups its turns."""
    rows = [(conv, *r, "own") for conv, turns in conversations.items() for r in turns]
    turns = spark.createDataFrame(rows, TURNS).repartition(5)
    audited = repair.audit_conversations(turns)
    names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    facts = {r.conv_id: tuple(r[n] for n in names) for r in audited.collect()}
    left = {c: {} for c in facts}
    for r in repair.repaired_turns(turns, audited).collect():
        assert r.turn not in left[r.conv_id]
        left[r.conv_id][r.turn] = (r.role, r.text)
    assert all(sorted(t) == list(range(len(t))) for t in left.values())
    return {c: (facts[c], [t for _, t in sorted(left[c].items())]) for c in facts}


def test_random_conversations_match_a_full_search(spark, monkeypatch):
    rng = np.random.default_rng(5)
    roles, texts = ["system", "user", "user", "assistant", "assistant", "tool"], ["Yes.", "No!", "cut off", " ", "", "Why?\n", "etc", "One.", "Two.", "Three."]
    conversations = {}
    for conv in range(250):
        turns = [(int(t), roles[rng.integers(6)], texts[rng.integers(10)]) for t in np.sort(rng.integers(0, 12, rng.integers(1, 8)))]
        if conv % 9 == 0:
            turns = [(None, *turns[0][1:]), *turns, turns[-1]]
        conversations[conv] = turns
    want = {c: by_hand(t) for c, t in conversations.items()}
    assert repaired(spark, conversations) == want
    monkeypatch.setattr(repair, "BLOCK", 3)  # every conversation in several blocks
    assert repaired(spark, conversations) == want


def test_long_conversations_nulls_and_an_empty_table(spark):
    long = [(i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(5000) if i != 2500] + [(4999, "assistant", "Turn 4999.")] * 700
    got = repaired(spark, {1: long, 2: [(0, None, None)], 3: [(0, "user", "word " * 400_000 + ".")]})
    facts, turns = got[1]
    assert facts[:6] == (1, 0, 700, 0, 701, 3 + 4 * 700) and facts[6] == "K" * 2500 + "I" + "K" * 2499 + "D" * 700
    assert turns[2499:2502] == [("assistant", "Turn 2499."), ("user", ""), ("assistant", "Turn 2501.")]
    assert got[2] == ((0, 1, 0, 0, 0, 4, "D"), [])
    assert got[3][0][5:] == (3, "KI") and got[3][1][1] == ("assistant", "")
    empty = spark.createDataFrame([], TURNS)
    assert repair.repaired_turns(empty, repair.audit_conversations(empty)).count() == 0
