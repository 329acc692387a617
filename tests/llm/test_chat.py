import random

from pyspark.sql import functions as F

from strata.llm.chat import END, TURN, format_conversations, learned_text, read_turns


def test_round_trip(spark):
    # Made-up turns, many of which imitate the format's own marks.
    rng = random.Random(8)
    texts = ["", None, "<|end|>", "~1", "~0~", "<", "|>", "a\nb", "<|turn|>user\nhi", "<<|next|>", "é日", "~", "plain"]
    rows = []
    for conv in [*range(30), None]:
        for turn in range(rng.choice([1, 2, 5, 150])):
            rows.append((conv, turn, rng.choice(["user", "assistant", "assistant", "system", "odd\n<|role~", None]), rng.choice(texts)))
    rows += [(100, None, "user", "first"), (100, 0, "assistant", "tie b"), (100, 0, "assistant", "tie a"), (100, 0, "assistant", "tie a")]
    shuffled = rng.sample(rows, len(rows))
    done = format_conversations(spark.createDataFrame(shuffled, "conv_id long, turn long, role string, text string"))
    done = done.withColumns({"turns": read_turns(F.col("formatted")), "learned": learned_text(F.col("segments"))})
    by_conversation = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        by_conversation.setdefault(conv, []).append((role or "", text or ""))
    got = done.collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in got} == by_conversation
    for r in got:
        turns = by_conversation[r.conv_id]
        assert r.learned == "".join(t for role, t in turns if role == "assistant")
        blocks = 1 + sum(a[0] != b[0] for a, b in zip(turns, turns[1:]))
        assert r.formatted.count(TURN) == r.formatted.count(END) == blocks


def test_no_turns(spark):
    assert format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
