"""Repair of conversation structure: the cheapest edits that give turns in their proper order.

A proper conversation is empty, or has a system turn at most, then user and assistant in turn.  The
grammar of repairs is in Chomsky normal form: its nonterminal (p, q) stands for turns that take a
conversation from state p to state q, so (p, q) is any (p, r) followed by (r, q), or one delivered turn
with its edit.  Every span of turns has a cell with the cheapest repair for each nonterminal, ties going to
the edits that come first in ASCII.  Cells of longer spans are combined from shorter ones, bottom-up.

In a grammar of this form a span gives the same cell wherever it is split.  One split is thus enough for each
span, spans double in length from level to level, and a long conversation can be cut into blocks whose
cells are found in different tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from strata.llm.batches import map_batches

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: What a truncated turn costs unless it is deleted.
TRUNCATED_COST = 3
#: Turn numbers that form one block of a conversation.
BLOCK = 1024

#: State after a turn of a role: 0 nothing yet, 1 system, 2 user, 3 assistant.
_NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
_STATES = range(4)
_DONE = (0, 3)
_PROPER = {"su", "ua", "au"}
#: A turn that must go, and a further copy of the turn before it.
_BAD, _COPY = "x", "+"
_NO_BLOCK = -(1 << 62)
_SHORT = 16

Cell = dict[tuple[int, int], tuple[int, str]]


def _cheapest(options: Iterator[tuple[tuple[int, int], tuple[int, str]]]) -> Cell:
    cell: Cell = {}
    for span, repair in options:
        if span not in cell or repair < cell[span]:
            cell[span] = repair
    return cell


def join_cells(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans."""
    return _cheapest(
        ((p, q), (a[0] + b[0], a[1] + b[1])) for (p, r), a in left.items() for (s, q), b in right.items() if r == s
    )


_STAY: Cell = {(p, p): (0, "") for p in _STATES}
_INSERTED = _cheapest([*_STAY.items(), *(((p, q), (COSTS[INSERT], INSERT)) for (p, role), q in _NEXT.items() if role != "s")])
#: Any number of inserted turns.
_INSERTIONS = reduce(join_cells, [_INSERTED] * len(_STATES))


@lru_cache(maxsize=1 << 14)
def _turn_cell(code: str) -> Cell:
    """One turn with its edit, and what may be inserted around it.

    ``code`` is the initial of its role, in upper case if the turn is truncated.
    """
    edits = [((p, p), (COSTS[DELETE], DELETE)) for p in _STATES]
    if code not in (_BAD, _COPY):
        more = TRUNCATED_COST * code.isupper()
        for (p, role), q in _NEXT.items():
            if role == code.lower():
                edits.append(((p, q), (COSTS[KEEP] + more, KEEP)))
            if role != "s":
                edits.append(((p, q), (COSTS[REROLE] + more, REROLE)))
    return join_cells(join_cells(_INSERTIONS, _cheapest(edits)), _INSERTIONS)


def _combine(cells: list[Cell]) -> Cell:
    """The cell over neighbouring spans, two of which are joined at a time."""
    while len(cells) > 1:
        cells = [join_cells(*cells[i : i + 2]) if i + 1 < len(cells) else cells[i] for i in range(0, len(cells), 2)]
    return cells[0]


@lru_cache(maxsize=1 << 14)
def _short_cell(codes: str) -> Cell:
    return _combine([_turn_cell(c) for c in codes])


def parse(codes: str) -> Cell:
    """The cell of a whole span of turns; those of short spans, which come again and again, are remembered."""
    return _combine([_short_cell(codes[i : i + _SHORT]) for i in range(0, len(codes), _SHORT)])


def _turns(codes: str, edits: str, done: int, system: bool) -> tuple[list[dict], bool]:
    """The turns that ``edits`` leave of a block: which delivered one (none: inserted), and a new role.

    ``done`` turns stand before the block; ``system`` tells whether the first of all is a system turn.
    """
    out, at, row = [], 0, -1
    for edit in edits:
        if edit != INSERT:
            row += codes[at] != _COPY
            at += 1
            if edit == DELETE:
                continue
        place = done + len(out)
        if edit == KEEP and not place:
            system = codes[at - 1].lower() == "s"
        role = None if edit == KEEP else "assistant" if (place - system) % 2 else "user"
        out.append({"place": place, "row": None if edit == INSERT else row, "role": role})
    return out, system


def _blocks(turns: DataFrame) -> DataFrame:
    """Each conversation's turns by blocks of turn numbers, in order, equal rows as one with their number."""
    block = F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(_NO_BLOCK)).cast("long")
    text = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    rows = turns.select("conv_id", block.alias("block"), "turn", text("role"), text("text"))
    counted = rows.groupBy("conv_id", "block", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies"))
    return counted.groupBy("conv_id", "block").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", "copies"))).alias("turns"))


def _same(role, text):
    """A digest of role and text; the length keeps them apart."""
    return F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))


_CELL = "array<struct<p:int,q:int,cost:long,edits:string>>"
_PLAN = "array<struct<place:long,row:int,role:string>>"
_COUNTS = ("blank", "duplicate", "truncated", "illegal")


def _parsed_blocks(blocks: DataFrame) -> DataFrame:
    """Faults and cell of every block; turns said in earlier blocks count as duplicates there."""
    said = blocks.select("conv_id", "block", F.explode(F.array_distinct(F.transform("turns", lambda t: _same(t["role"], t["text"])))).alias("same"))
    first = said.groupBy("conv_id", "same").agg(F.min("block").alias("first"))
    known = said.join(first, ["conv_id", "same"]).where("block > first").groupBy("conv_id", "block").agg(F.collect_list("same").alias("known"))
    narrow = F.transform("turns", lambda t: F.struct(
        F.rpad(F.substring(t["role"], 1, 1), 1, " ").alias("initial"), _same(t["role"], t["text"]).alias("same"), t["copies"].alias("copies"),
        F.regexp_extract(t["text"], r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1).alias("last"),
    ))
    numbers = F.array_distinct(F.filter(F.transform("turns", lambda t: t["turn"]), F.isnotnull))
    facts = blocks.select(
        "conv_id", "block", narrow.alias("turns"), F.array_min(numbers).alias("least"), F.array_max(numbers).alias("most"), F.size(numbers).cast("long").alias("numbers")
    ).join(known, ["conv_id", "block"], "left")
    schema = f"conv_id {facts.schema['conv_id'].dataType.simpleString()}, block long, least long, most long, numbers long, codes string, ends string, cell {_CELL}, " + ", ".join(f"{c} long" for c in _COUNTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for block in batch.to_pylist():
                seen, codes, initials, count = set(block["known"] or ()), [], [], dict.fromkeys(_COUNTS, 0)
                for turn in block["turns"]:
                    copies, initial = turn["copies"], turn["initial"]
                    blank, said_before = not turn["last"], turn["same"] in seen
                    cut = not blank and not said_before and turn["last"] not in ".!?"
                    seen.add(turn["same"])
                    count["blank"] += copies * blank
                    count["duplicate"] += 0 if blank else copies - 1 + said_before
                    count["truncated"] += cut
                    code = initial if initial in "sua" else "o"
                    codes.append((_BAD if blank or said_before else code.upper() if cut else code) + _COPY * (copies - 1))
                    initials.append(initial * copies)
                codes, initials = "".join(codes), "".join(initials)
                count["illegal"] = sum(a + b not in _PROPER for a, b in zip(initials, initials[1:]))
                cell = [{"p": p, "q": q, "cost": cost, "edits": edits} for (p, q), (cost, edits) in parse(codes).items()]
                rows.append({**block, **count, "codes": codes, "ends": initials[0] + initials[-1], "cell": cell})
            yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    arrow = to_arrow_schema(_parse_datatype_string(schema))
    return map_batches(facts, run, schema)


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair, and the ``plan`` that :func:`repaired_turns` follows.

    ``turns`` has conv_id, turn, role and text; other columns are not read.  Turns are taken by number, nulls
    first; where a number is repeated, by role and text.  A null role or text is empty.

    * ``gaps``: missing numbers between the least and the greatest turn;
    * ``blank`` (no text), ``duplicate`` (role and text said before) and ``truncated`` (last character not
      one of ``.!?``) count each turn by its first fault; ``illegal`` counts neighbours whose roles may not follow each other;
    * ``cost`` and ``audit``: the repair's cost and its edits in order.  K keeps a turn, R makes it one of the
      user or assistant, D deletes it, as it must blank and duplicate ones, and I inserts an empty turn.

    An empty table gives no rows.  Blocks of 1,024 turn numbers are parsed apart, whatever the length of a
    conversation; its edits, one letter a turn, come together in one row.
    """
    parsed = _parsed_blocks(_blocks(turns))
    facts = [c for c in parsed.columns if c != "conv_id"]
    whole = parsed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(*facts))).alias("blocks"))
    schema = f"conv_id {parsed.schema['conv_id'].dataType.simpleString()}, gaps long, " + ", ".join(f"{c} long" for c in _COUNTS)
    schema += f", cost long, audit string, plan array<struct<block:long,turns:{_PLAN}>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([_settle(r["conv_id"], r["blocks"]) for r in batch.to_pylist()], schema=arrow)

    arrow = to_arrow_schema(_parse_datatype_string(schema))
    return map_batches(whole, run, schema)


def _settle(conversation, blocks: list[dict]) -> dict:
    """Combines the blocks of a conversation and shares out the edits of its cheapest repair."""
    cell = _combine([{(c["p"], c["q"]): (c["cost"], c["edits"]) for c in b["cell"]} for b in blocks])
    cost, audit = min(cell[0, q] for q in _DONE if (0, q) in cell)
    plan, at, done, system = [], 0, 0, False
    for number, block in enumerate(blocks, 1):
        start, left = at, len(block["codes"])
        while left:
            left -= audit[at] != INSERT
            at += 1
        if number == len(blocks):
            at = len(audit)
        kept, system = _turns(block["codes"], audit[start:at], done, system)
        done += len(kept)
        plan.append({"block": block["block"], "turns": kept})
    numbered = [b for b in blocks if b["numbers"]]
    gaps = max(b["most"] for b in numbered) - min(b["least"] for b in numbered) + 1 - sum(b["numbers"] for b in numbered) if numbered else 0
    counts = {c: sum(b[c] for b in blocks) for c in _COUNTS}
    counts["illegal"] += sum(a["ends"][1] + b["ends"][0] not in _PROPER for a, b in zip(blocks, blocks[1:]))
    return {"conv_id": conversation, "gaps": gaps, **counts, "cost": cost, "audit": audit, "plan": plan}


def repaired_turns(turns: DataFrame, audited: DataFrame) -> DataFrame:
    """The turns that the repairs of :func:`audit_conversations` leave: conv_id, turn (from 0, no gaps), role and text.

    An inserted turn has an empty text.  A conversation of which nothing is left has no rows.
    """
    plan = audited.select("conv_id", F.inline("plan")).withColumnRenamed("turns", "plan")
    kept = _blocks(turns).join(plan, ["conv_id", "block"]).select("conv_id", "turns", F.inline("plan"))
    delivered = F.get("turns", F.col("row"))
    return kept.select(
        "conv_id", F.col("place").alias("turn"), F.coalesce("role", delivered["role"]).alias("role"), F.coalesce(delivered["text"], F.lit("")).alias("text")
    )
