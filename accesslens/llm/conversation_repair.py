"""Repairs the turns of conversations: an optional system turn, then user and assistant by turns.

A repair keeps, deletes or re-roles turns and inserts empty ones. The cheapest is found by interval parsing
under a weighted grammar in Chomsky normal form. Its symbols are pairs of states, such as *what leads from an
expected user turn to an expected assistant turn*; a symbol derives the edits of one turn or two symbols that meet in a
state, and insertions are closed into every turn. The cell of a span holds, for each symbol, the least cost and
the edits behind it. Cells are combined bottom-up by the length of their spans, from single turns to the whole.
As symbols can be split at any turn, two neighbouring halves give a span all that any other split would.

Only one character for each turn, its mark, enters the parse. Texts stay in Spark: marks are gathered by blocks
of turns, and the edits go back to the turns of each block, so that a very long conversation is spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Turn numbers whose rows are sorted and repaired together.
BLOCK = 256
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5

#: A turn's mark: one column for each role (system, user, assistant, other), one row for each fault.
INITIALS = "suao"
SOUND, CUT_OFF, BLANK, REPEATED = "suao", "SUAO", "0123", "4567"
_ROLE = {mark: INITIALS[i % 4] for i, mark in enumerate(SOUND + CUT_OFF + BLANK + REPEATED)}

#: States by what came last: nothing, a system turn, a user turn, an assistant turn; and the turns that may follow.
START = "-"
FOLLOWS = {START: "su", "s": "u", "u": "a", "a": "u"}
ENDS = START + "a"
_TURNS_TO = {(p, q): q for p, after in FOLLOWS.items() for q in after}

Cell = dict[tuple[str, str], tuple[int, str]]


def _join(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans: for each pair of states the least cost, then the first edits by ASCII."""
    found: Cell = {}
    for (p, q), (cost, edits) in left.items():
        for (r, s), (more, others) in right.items():
            if q == r:
                way = (cost + more, edits + others)
                if (p, s) not in found or way < found[p, s]:
                    found[p, s] = way
    return found


def _insertions() -> Cell:
    """What insertions alone lead to, from nothing inserted up to one turn for each state."""
    closed: Cell = {(p, p): (0, "") for p in FOLLOWS}
    single = closed | {move: (INSERT, "I") for move, role in _TURNS_TO.items() if role in "ua"}
    for _ in FOLLOWS:
        closed = _join(closed, single)
    return closed


INSERTED = _insertions()


def _turn(mark: str) -> Cell:
    """The cell of one turn, with what may be inserted before it."""
    cell: Cell = {(p, p): (DELETE, "D") for p in FOLLOWS}
    if mark in SOUND + CUT_OFF:
        extra = TRUNCATED if mark in CUT_OFF else 0
        cell |= {move: (REROLE + extra, "R") for move, role in _TURNS_TO.items() if role in "ua"}
        cell |= {move: (KEEP + extra, "K") for move, role in _TURNS_TO.items() if role == _ROLE[mark]}
    return _join(INSERTED, cell)


TURNS = {mark: _turn(mark) for mark in _ROLE}


def _parse(marks: str) -> tuple[int, str]:
    cells = [TURNS[mark] for mark in marks] or [INSERTED]
    while len(cells) > 1:
        odd = cells[len(cells) & ~1 :]
        cells = [_join(a, b) for a, b in zip(cells[::2], cells[1::2])] + odd
    whole = _join(cells[0], INSERTED)
    return min(way for (p, q), way in whole.items() if p == START and q in ENDS)


_parse_short = lru_cache(1 << 16)(_parse)


def cheapest_repair(marks: str) -> tuple[int, str]:
    """The least cost of repairing turns with these ``marks``, and the edits' initials in order (K, R, D, I)."""
    return _parse_short(marks) if len(marks) <= 64 else _parse(marks)


def repaired_roles(marks: str, edits: str) -> list[str]:
    """For each turn the roles that stand in its place: inserted ones in lower case, its own in upper case.

    Insertions before a turn belong to it, those after the last turn to the last.
    """
    found, here, last = [], "", START
    for edit in edits:
        if edit != "D":
            last = _ROLE[marks[len(found)]] if edit == "K" else FOLLOWS[last][-1]
            here += last if edit == "I" else last.upper()
        if edit != "I":
            found.append(here)
            here = ""
    if found:
        found[-1] += here
    return found


def _illegal(marks: str) -> int:
    return sum(_ROLE[a] + _ROLE[b] not in ("su", "ua", "au") for a, b in pairwise(marks))


_REPAIR = "blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, roles string"


def _repair(blocks: pd.Series) -> pd.DataFrame:
    """From the marks of a conversation's blocks, joined by spaces, to its faults and its repair."""
    rows = []
    for joined in blocks:
        marks = joined.replace(" ", "")
        cost, audit = cheapest_repair(marks)
        roles, parts = repaired_roles(marks, audit), []
        for block in joined.split(" "):
            parts.append(",".join(roles[: len(block)]))
            roles = roles[len(block) :]
        faults = (sum(map(marks.count, kind)) for kind in (BLANK, REPEATED, CUT_OFF))
        rows.append((*faults, _illegal(marks), cost, audit, " ".join(parts)))
    return pd.DataFrame(rows, columns=["blank", "duplicate", "truncated", "illegal", "cost", "audit", "roles"])


#: White space at the end of a text, which hides its last character.
_WHITE = "' \\t\\n\\u000b\\f\\r'"


def _marked(turns: DataFrame) -> DataFrame:
    """``turns`` in blocks, with a ``print`` of the text and the mark they have if they repeat no other."""
    known = turns.where("conv_id is not null").select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    trimmed, initial = F.expr(f"trim(TRAILING {_WHITE} FROM text)"), F.substring("role", 1, 1)
    fault = F.when(trimmed == "", F.lit(BLANK)).when(F.right(trimmed, F.lit(1)).isin(".", "!", "?"), F.lit(SOUND)).otherwise(F.lit(CUT_OFF))
    column = F.when(initial == "s", 1).when(initial == "u", 2).when(initial == "a", 3).otherwise(4)
    at = F.coalesce("turn", F.lit(-(1 << 63)))
    return known.select("*", at.alias("at"), F.floor(at / BLOCK).alias("block"), F.md5("text").alias("print"), F.substring(fault, column, F.lit(1)).alias("mark"))


def parse_conversations(turns: DataFrame) -> DataFrame:
    """The faults of each conversation and its cheapest repair, from rows ``conv_id, turn, role, text``.

    Turns stand in the order of ``turn`` (null first), then ``role`` and a digest of the text. One row for each
    ``conv_id``: ``gaps`` in the turn numbers; turns that are ``blank``, ``duplicate`` (role and text of an earlier
    turn) or ``truncated`` (no final ``.``, ``!`` or ``?``), each counted under its first fault; ``illegal``
    neighbours; the ``cost`` of the repair, its edits' initials in ``audit``, and ``repair``, which
    ``repair_turns`` applies. A null role is no role, a null text is blank, and rows without a ``conv_id`` are
    left out.
    """
    same = _marked(turns).groupBy("conv_id", "block", "at", "turn", "role", "print", "mark").agg(F.count("*").alias("copies"))
    blank = F.col("mark").isin(*BLANK)
    # Copies at several places: the first stays, so every other row needs to know where that was.
    spread = same.where(~blank).groupBy("conv_id", "role", "print").agg(F.min("at").alias("first"), F.count("*").alias("places")).where("places > 1")
    again = F.translate("mark", SOUND + CUT_OFF, REPEATED + REPEATED)
    one, copies = F.col("first").isNull() | (F.col("at") == F.col("first")), F.col("copies").cast("int")
    marks = F.when(blank, F.repeat("mark", copies)).when(one, F.concat("mark", F.repeat(again, copies - 1))).otherwise(F.repeat(again, copies))
    marked = same.join(spread, ["conv_id", "role", "print"], "left").withColumn("marks", marks)

    in_order = F.sort_array(F.collect_list(F.struct("at", "role", "print", "marks")))
    blocks = marked.groupBy("conv_id", "block").agg(
        F.array_join(in_order["marks"], "").alias("marks"), F.min("turn").alias("low"), F.max("turn").alias("high"), F.size(F.collect_set("turn")).alias("turns")
    )
    gaps = F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("turns"), F.lit(0))
    whole = blocks.groupBy("conv_id").agg(gaps.alias("gaps"), F.sort_array(F.collect_list(F.struct("block", "marks"))).alias("blocks"))
    found = whole.withColumn("found", F.pandas_udf(_repair, _REPAIR)(F.array_join("blocks.marks", " ")))
    names = ["blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    repair = F.arrays_zip(F.col("blocks.block").alias("block"), F.split("found.roles", " ").alias("roles"))
    return found.select("conv_id", "gaps", *(f"found.{name}" for name in names), repair.alias("repair"))


def repair_turns(turns: DataFrame, parsed: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id, place, role, text``, in the order of ``place``.

    ``parsed`` is what ``parse_conversations`` gives for the same ``turns``. Inserted turns have an empty text.
    """
    order = Window.partitionBy("conv_id", "block").orderBy("at", "role", "print")
    rows = _marked(turns).withColumn("row", F.row_number().over(order))
    parts = parsed.select("conv_id", F.inline("repair"))
    here = F.split(F.element_at(F.split("roles", ","), F.col("row")), "")
    placed = rows.join(parts, ["conv_id", "block"]).select("*", F.posexplode(F.filter(here, lambda x: x != "")).alias("step", "letter"))
    initial = F.lower("letter")
    own, name = F.col("letter") != initial, F.when(initial == "u", "user").otherwise("assistant")
    return placed.select(
        "conv_id",
        F.struct("block", "row", "step").alias("place"),
        F.when(own & (F.substring("role", 1, 1) == initial), F.col("role")).otherwise(name).alias("role"),
        F.when(own, F.col("text")).otherwise("").alias("text"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256``: the digest of each conversation's lines ``role:text``, joined by line feeds.

    ``turns`` is what ``repair_turns`` gives. A digest takes its text in order, so each conversation is read by
    one task, turn by turn; none is held in memory.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, digest = None, None
        for rows in batches:
            done = []
            for key, line in zip(rows["conv_id"], rows["line"]):
                if digest is not None and key == last:
                    digest.update(b"\n")
                else:
                    if digest is not None:
                        done.append((last, digest.hexdigest()))
                    last, digest = key, hashlib.sha256()
                digest.update(line.encode())
            yield pd.DataFrame(done, columns=["conv_id", "sha256"])
        if digest is not None:
            yield pd.DataFrame([(last, digest.hexdigest())], columns=["conv_id", "sha256"])

    lines = turns.select("conv_id", "place", F.concat("role", F.lit(":"), "text").alias("line"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "line").mapInPandas(run, f"conv_id {kind}, sha256 string")
