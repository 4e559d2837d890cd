"""Repairing the structure of conversations at the least cost.

A sound conversation may open with a system turn, then alternates between user and assistant and ends
with an assistant. A damaged one is repaired by edits: keep a turn, give it another role, delete it, or
insert an empty turn. All ways to do so form a lattice of turns read and states reached. Two searches
run through it, one from either end, each taking up the cheapest node next; where they meet, every
crossing of the least cost is followed up, and the audit that comes first in the alphabet wins.

Only one letter for each turn reaches the search. Texts stay in Spark.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesgate.llm.frames import stored

#: What an edit costs. Keeping or re-roling a turn that breaks off costs TRUNCATED more.
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: Turns searched at once. Longer conversations are searched in segments, whose results are joined.
SEGMENT = 64

#: States after some turns: none yet, a system turn, a user turn, an answered user.
NEW, OPENED, ASKED, ANSWERED = range(4)
STATES = (NEW, OPENED, ASKED, ANSWERED)

BLANK, DUPLICATE, CUT_OFF = "blank", "duplicate", "truncated"
_SPACE = r"\x20\x09-\x0D"


def _next_state(state: int) -> int:
    """The state after the user or assistant turn that is due."""
    return ANSWERED if state == ASKED else ASKED


def _edits(code: str | None, state: int) -> Iterator[tuple[int, str, int]]:
    """(cost, letter, next state) of the edits of a turn, or of an insertion for no turn.

    A turn's code is its role's initial, in upper case if it breaks off, or a hyphen if it must go.
    """
    if code is None:
        yield INSERT, "I", _next_state(state)
        return
    yield DELETE, "D", state
    if code == "-":
        return
    extra = TRUNCATED if code.isupper() else 0
    yield REROLE + extra, "R", _next_state(state)
    role = code.lower()
    if role == "s" and state == NEW:
        yield extra, "K", OPENED
    elif role == ("a" if state == ASKED else "u"):
        yield extra, "K", _next_state(state)


@lru_cache(maxsize=100_000)
def cheapest_edits(codes: str, start: int, ends: tuple[int, ...]) -> tuple[int, str]:
    """(cost, audit) of the cheapest edits that lead from one state to one of others.

    Nodes of equal cost are taken up in the order of their turns. Edits that cost nothing move on by a
    turn, so a node's least audit is known when its turn comes.
    """
    size = len(codes)
    forward = {(0, start): (0, "")}
    backward = {(size, end): (0, "") for end in ends}
    heaps = [[(0, 0, start)], [(0, -size, end) for end in ends]]
    heapq.heapify(heaps[1])
    done: list[set[tuple[int, int]]] = [set(), set()]

    def edges(side: int, at: int, state: int) -> Iterator[tuple[int, str, tuple[int, int]]]:
        """The edits that leave a node, or for the backward search those that enter it."""
        if side == 0:
            for turn, code in ((at + 1, codes[at : at + 1]), (at, None)):
                if code != "":
                    for cost, letter, after in _edits(code, state):
                        yield cost, letter, (turn, after)
            return
        for before in STATES:
            for turn, code in ((at - 1, codes[at - 1 : at] if at else ""), (at, None)):
                if code != "":
                    for cost, letter, after in _edits(code, before):
                        if after == state:
                            yield cost, letter, (turn, before)

    best: tuple[float, str] = (float("inf"), "")
    labels = (forward, backward)
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best[0]:
        side = 0 if heaps[0][0][0] <= heaps[1][0][0] else 1
        _, at, state = heapq.heappop(heaps[side])
        node = (abs(at), state)
        if node in done[side]:
            continue
        done[side].add(node)
        cost, audit = labels[side][node]
        for more, letter, other in edges(side, *node):
            label = (cost + more, audit + letter if side == 0 else letter + audit)
            if other in done[1 - side]:
                rest_cost, rest = labels[1 - side][other]
                best = min(best, (label[0] + rest_cost, label[1] + rest if side == 0 else rest + label[1]))
            if other not in done[side] and label < labels[side].get(other, (float("inf"), "")):
                labels[side][other] = label
                heapq.heappush(heaps[side], (label[0], other[0] if side == 0 else -other[0], other[1]))
    return best


def repair_plan(codes: str) -> tuple[int, str]:
    """(cost, audit) of the cheapest repair of a whole conversation."""
    reached = {NEW: (0, "")}
    for first in range(0, len(codes), SEGMENT):
        segment = codes[first : first + SEGMENT]
        last = first + SEGMENT >= len(codes)
        found = {}
        for ends in [(NEW, ANSWERED)] if last else [(state,) for state in STATES]:
            ways = []
            for state, (cost, audit) in reached.items():
                more, added = cheapest_edits(segment, state, ends)
                ways.append((cost + more, audit + added))
            found[ends[-1]] = min(ways)
        reached = {state: way for state, way in found.items() if way[0] != float("inf")}
    return min(reached.values())


def repaired_turns(codes: str, audit: str) -> list[dict]:
    """The turns after the repair: each one's place before it, from 0, and its new role, null if the same."""
    turns, state, place = [], NEW, 0
    for letter in audit:
        kept_system = letter == "K" and codes[place].lower() == "s"
        if letter != "D":
            state = OPENED if kept_system else _next_state(state)
            role = "user" if state == ASKED else "assistant"
            turns.append({"place": None if letter == "I" else place, "new_role": None if letter == "K" else role})
        place += letter != "I"
    return turns


def _marked(turns: DataFrame) -> DataFrame:
    """Each turn's place in its conversation, its fault, its code and how it follows the turn before."""
    by_turn = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    placed = turns.select("conv_id", "turn", "role", "text").withColumns({
        "place": F.row_number().over(by_turn) - 1,
        "before": F.lag(F.coalesce(F.left("role", F.lit(1)), F.lit(""))).over(by_turn),
        "turn_before": F.lag("turn").over(by_turn),
    })
    # Both windows are dealt by conversation, so the texts are shuffled once.
    seen = F.row_number().over(same) > 1
    blank = ~F.coalesce(F.col("text").rlike(f"[^{_SPACE}]"), F.lit(False))
    fault = F.when(blank, BLANK).when(seen, DUPLICATE).when(~F.col("text").rlike(rf"[.!?][{_SPACE}]*\z"), CUT_OFF)
    initial = F.coalesce(F.left("role", F.lit(1)), F.lit(""))
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    code = F.when(F.col("fault").isin(BLANK, DUPLICATE), "-").when(F.col("fault") == CUT_OFF, F.upper(letter)).otherwise(letter)
    return placed.withColumn("fault", fault).withColumns({
        "code": code,
        "illegal": F.col("before").isNotNull() & ~F.concat("before", initial).isin("su", "ua", "au"),
        "new_turn": F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("turn_before")),
    }).drop("before", "turn_before")


@dataclass
class Repair:
    """``conversations`` has one row for each: its faults and the audit and cost of its repair. ``turns`` has
    the repaired turns (conv_id, step, role, text)."""

    conversations: DataFrame
    turns: DataFrame


def repair_conversations(turns: DataFrame) -> Repair:
    """Repair all conversations (conv_id, turn, role, text).

    Turns go by ``turn``, nulls first, then by role and text. A turn's first fault counts: no visible text,
    a repetition of an earlier turn, or an end without a full stop, question or exclamation mark. Blank
    and repeated turns are deleted. A role other than system, user and assistant never fits. ``gaps``
    counts the missing numbers between the first and the last turn.
    """
    marked = stored(_marked(turns), "conversation-turns")
    found = marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in (BLANK, DUPLICATE, CUT_OFF)],
        F.count_if("illegal").alias("illegal"),
        F.array_join(F.sort_array(F.collect_list(F.struct("place", "code")))["code"], "").alias("codes"),
    )

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("place", pa.int32()), ("new_role", pa.string())]))
        for batch in batches:
            codes = batch.column("codes").to_pylist()
            plans = [repair_plan(c) for c in codes]
            new = [
                pa.array([cost for cost, _ in plans], pa.int64()),
                pa.array([audit for _, audit in plans], pa.string()),
                pa.array([repaired_turns(c, audit) for c, (_, audit) in zip(codes, plans, strict=True)], kind),
            ]
            kept = [batch.column(n) for n in batch.schema.names if n != "codes"]
            yield pa.RecordBatch.from_arrays(kept + new, names=names)

    schema = found.drop("codes").schema.add("cost", "long").add("audit", "string")
    schema = schema.add("steps", T.ArrayType(T.StructType().add("place", T.IntegerType()).add("new_role", T.StringType())))
    names = schema.names
    planned = stored(found.mapInArrow(plan, schema), "conversation-plans")
    steps = planned.select("conv_id", F.posexplode("steps").alias("step", "edit")).select("conv_id", "step", "edit.*")
    repaired = steps.join(marked.select("conv_id", "place", "role", "text"), ["conv_id", "place"], "left")
    repaired = repaired.select("conv_id", "step", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return Repair(planned.drop("steps"), repaired)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """conv_id and the SHA-256 digest of its turns (conv_id, step, role, text), written as role:text lines.

    The turns stream through the digest in order, so a conversation of any length fits.
    """
    line = F.concat(F.coalesce("role", F.lit("")), F.lit(":"), F.coalesce("text", F.lit("")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if state is None or key != current:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    current, state = key, hashlib.sha256(text.encode())
                else:
                    state.update(b"\n" + text.encode())
            yield _digest_rows(done)
        if state is not None:
            yield _digest_rows([(current, state.hexdigest())])

    rows = turns.select("conv_id", "step", line.alias("line")).repartition("conv_id").sortWithinPartitions("conv_id", "step")
    return rows.select("conv_id", "line").mapInArrow(digest, "conv_id long, sha256 string")


def _digest_rows(rows: list[tuple[int, str]]) -> pa.RecordBatch:
    columns = [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())]
    return pa.RecordBatch.from_arrays(columns, names=["conv_id", "sha256"])
