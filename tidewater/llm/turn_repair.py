"""Conversations repaired with the cheapest edits.

A good conversation has an optional system message and then user and assistant in turn.
Every message can be kept, given the role that is due, or deleted, and empty messages can be
inserted. Among the cheapest ways the one whose edits come first in the alphabet is taken.

What may follow depends on four states only: at the start, and after a system, user or
assistant message. The edits are found by divide and conquer: costs from the start and
costs to the end, one number per state, meet in the middle of the conversation, the best state
there is fixed, and both halves are solved alone. So no table of choices is kept.

Rows are split by range in conversation order. A conversation that reaches over several parts
is first summed up per part, as costs from every state to every other; these few numbers
decide the states at its cuts, and every part is then repaired alone.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import count, groupby, islice, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidewater.session import number_rows

START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after the message that is due in each state: a user's, or the assistant's after a user.
DUE = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
FITS = {(START, "s"): SYSTEM, **{(s, ROLES[DUE[s]][0]): DUE[s] for s in range(4)}}
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
NEVER = float("inf")
#: Costs of ending in each state: an open question needs an answer, a lone system message both.
END = (0, 2 * INSERT, INSERT, 0)

Message = tuple[str, str]
Costs = tuple[float, ...]


@cache
def edits_of(message: Message) -> list[tuple[int, int, int, str]]:
    """``(state before, state after, cost, edits)`` of all ways to treat a message, inserts before it included.

    A message is its role's first letter and its fault: ``blank``, ``duplicate``, ``truncated`` or none.
    """
    initial, fault = message
    flaw = TRUNCATED * (fault == "truncated")
    ways = []
    for state in range(4):
        at = state
        for inserted in range(3):
            before, cost = "I" * inserted, INSERT * inserted
            ways.append((state, at, cost + DELETE, before + "D"))
            if fault not in ("blank", "duplicate"):
                ways.append((state, DUE[at], cost + REROLE + flaw, before + "R"))
                if (at, initial) in FITS:
                    ways.append((state, FITS[at, initial], cost + KEEP + flaw, before + "K"))
            at = DUE[at]
    return ways


@cache
def _onward(costs: Costs, ranks: tuple[int, ...], message: Message) -> tuple[float, Costs, tuple[int, ...]]:
    """Costs of reaching each state after one more message, less their least, which comes first.

    ``ranks`` order the states by the edits that lead to them. No edits of one state begin with all of
    another's, since as many messages are treated in both and each text of edits ends with one of them.
    """
    best = [min(((costs[s] + c, ranks[s], e) for s, t, c, e in edits_of(message) if t == state and costs[s] < NEVER),
                default=(NEVER, 4, "")) for state in range(4)]
    order = sorted({b[1:] for b in best})
    least = min(b[0] for b in best)
    return least, tuple(b[0] - least for b in best), tuple(order.index(b[1:]) for b in best)


@cache
def _back(costs: Costs, message: Message) -> Costs:
    """Costs from each state before a message to the end, less a constant; ``costs`` are those after it."""
    best = [min(c + costs[t] for s, t, c, _ in edits_of(message) if s == state) for state in range(4)]
    return tuple(b - min(best) for b in best)


def _only(state: int) -> Costs:
    return tuple(0 if s == state else NEVER for s in range(4))


def costs_from(state: int, messages: Iterable[Message]) -> tuple[Costs, tuple[int, ...]]:
    """Costs of reaching each state from ``state`` over ``messages``, and the order of the edits that do."""
    total, costs, ranks = 0, _only(state), (0, 0, 0, 0)
    for message in messages:
        least, costs, ranks = _onward(costs, ranks, message)
        total += least
    return tuple(total + c for c in costs), ranks


def cheapest_edits(messages: list[Message], state: int = START, end: Costs = END) -> Iterator[tuple[int, str, int]]:
    """``state before, edits, state after`` for every message; ``end`` holds the costs of stopping in each state."""
    if len(messages) == 1:
        _, edits, after = min((c + end[t], e, t) for s, t, c, e in edits_of(messages[0]) if s == state)
        yield state, edits, after
    elif messages:
        half = len(messages) // 2
        there, ranks = costs_from(state, messages[:half])
        rest = end
        for message in reversed(messages[half:]):
            rest = _back(rest, message)
        middle = min(range(4), key=lambda s: (there[s] + rest[s], ranks[s]))
        yield from cheapest_edits(messages[:half], state, _only(middle))
        yield from cheapest_edits(messages[half:], middle, end)


def states_at_cuts(parts: list[list[tuple[Costs, tuple[int, ...]]]]) -> list[int]:
    """The best states between the parts of a conversation and at its end.

    Each part is given as ``costs_from`` every state over its messages.
    """
    costs, ranks, came = _only(START), (0, 0, 0, 0), []
    for part in parts:
        best = [min((costs[s] + part[s][0][t], ranks[s], part[s][1][t], s) for s in range(4)) for t in range(4)]
        order = sorted({b[1:3] for b in best})
        costs, ranks = tuple(b[0] for b in best), tuple(order.index(b[1:3]) for b in best)
        came.append([b[3] for b in best])
    states = [min(range(4), key=lambda s: (costs[s] + END[s], ranks[s]))]
    for before in reversed(came[1:]):
        states.append(before[states[-1]])
    return states[::-1]


def _faults(rows: DataFrame) -> DataFrame:
    """``rows`` with their ``fault``; of equal messages of a conversation all but the first are duplicates."""
    same = F.sha2(F.concat_ws("\n", F.length("role"), "role", "text").cast("binary"), 256)
    firsts = rows.groupBy("conv_id", same.alias("same")).agg(F.min("row_id").alias("row_id")).select("row_id", F.lit(True).alias("first"))
    said = F.rtrim(F.col("text"), F.lit(" \t\n\x0b\f\r"))
    fault = F.when(said == "", "blank").when(F.col("first").isNull(), "duplicate").when(~F.right(said, F.lit(1)).isin(*".!?"), "truncated")
    return rows.join(firsts, "row_id", "left").withColumn("fault", F.coalesce(fault, F.lit(""))).drop("first")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for part in range(0, len(batch), 1000) for row in batch.slice(part, 1000).to_pylist())


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, list[dict]]]:
    """All messages of a conversation in one part, one such run after another, from rows in order."""
    for key, run in groupby(_rows(batches), key=lambda r: (r["conv_id"], r["part"])):
        yield key, list(run)


def _messages(run: list[dict]) -> list[Message]:
    return [(r["role"][:1] if r["role"][:1] in ("s", "u", "a") else "", r["fault"]) for r in run]


def _map(rows: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]], columns: str) -> DataFrame:
    """``rows`` mapped to dictionaries of ``conv_id`` and ``columns``, some thousand at a time."""
    schema = StructType([rows.schema["conv_id"], *StructType.fromDDL(columns).fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = work(batches)
        while some := list(islice(made, 1000)):
            yield pa.RecordBatch.from_pylist(some, arrow)

    return rows.mapInArrow(run, schema)


def _in_parts(turns: DataFrame, part_rows: int) -> tuple[DataFrame, dict[tuple, tuple[int, int, bool]]]:
    """Messages in order with their faults; and for each part of a split conversation the states at its ends, and whether it is the last."""
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    given = number_rows(turns.where("conv_id IS NOT NULL").select("conv_id", F.col("turn").cast("bigint").alias("turn"), *text))
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "text", "row_id"]
    parts = max(int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")), given.count() // part_rows + 1)
    # The new numbers rise through the order, and their upper bits are the part.
    rows = _faults(number_rows(given.repartitionByRange(parts, *order).sortWithinPartitions(*order).drop("row_id")))
    rows = rows.withColumn("part", F.shiftright("row_id", 33))

    # Only the first and the last conversation of a part can reach into others, so there are fewer split ones than parts.
    ends = rows.groupBy("part").agg(F.min("conv_id").alias("a"), F.max("conv_id").alias("b"))
    split = ends.select(F.explode(F.array_distinct(F.array("a", "b"))).alias("conv_id")).groupBy("conv_id").count().where("count > 1")

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for (conv_id, part), run in _runs(batches):
            found = [costs_from(s, _messages(run)) for s in range(4)]
            yield {"conv_id": conv_id, "part": part, "costs": [f[0] for f in found], "ranks": [f[1] for f in found]}

    of_split = rows.select("conv_id", "part", "row_id", "role", "fault").join(F.broadcast(split.select("conv_id")), "conv_id")
    sums = _map(of_split.repartition("part").sortWithinPartitions("row_id"), sum_up, "part bigint, costs array<array<double>>, ranks array<array<int>>")
    cuts = {}
    for conv_id, found in groupby(sorted(sums.collect(), key=lambda r: (r["conv_id"], r["part"])), key=lambda r: r["conv_id"]):
        found = list(found)
        states = [START, *states_at_cuts([[(tuple(c), tuple(k)) for c, k in zip(r["costs"], r["ranks"], strict=True)] for r in found])]
        cuts |= {(conv_id, r["part"]): (states[i], states[i + 1], i + 1 == len(found)) for i, r in enumerate(found)}
    return rows.repartition("part").sortWithinPartitions("row_id"), cuts


def _repaired(key: tuple, run: list[dict], cuts: dict[tuple, tuple[int, int, bool]]) -> Iterator[dict]:
    """The rows of ``run`` and the inserted ones between them with their ``edit``; kept and re-roled rows have their new role."""
    state, after, last = cuts.get(key, (START, None, True))
    end = END if after is None else _only(after)

    def inserted(row_id: int) -> dict:
        return {"conv_id": key[0], "row_id": row_id, "turn": None, "fault": "", "edit": "I", "role": ROLES[state], "text": ""}

    for row, (state, edits, after) in zip(run, cheapest_edits(_messages(run), state, end), strict=True):
        for _ in edits[:-1]:
            state = DUE[state]
            yield inserted(row["row_id"])
        role = ROLES[DUE[state]] if edits[-1] == "R" else row["role"]
        yield {**{k: row[k] for k in ("conv_id", "row_id", "turn", "fault", "text")}, "edit": edits[-1], "role": role}
    state = after
    while last and state in (SYSTEM, USER):
        state = DUE[state]
        yield inserted(run[-1]["row_id"])


def repair_turns(turns: DataFrame, part_rows: int = 200_000) -> DataFrame:
    """Every message of ``turns`` and every inserted one with its ``edit``: K(eep), R(erole), D(elete) or I(nsert).

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored, and so are rows
    without a ``conv_id``. Messages are taken by turn, those without one first, equal turns by
    role and text. A null role or text counts as empty. ``row_id`` and then ``step`` give the
    order, ``fault`` tells what was wrong with a message. Without the deleted rows the result is the repaired conversation.
    """
    rows, cuts = _in_parts(turns, part_rows)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for key, run in _runs(batches):
            yield from ({**row, "step": step} for step, row in enumerate(_repaired(key, run, cuts)))

    return _map(rows, repair, "row_id bigint, step int, turn bigint, fault string, edit string, role string, text string")


PIECE = ("row_id bigint, step int, gaps bigint, low bigint, high bigint, blank bigint, duplicate bigint, truncated bigint, "
         "illegal bigint, cost bigint, first string, last string, audit string, lines binary")
REPORT = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string"
SUMMED = ("blank", "duplicate", "truncated", "illegal", "cost")
_COST = {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}


def _illegal(pairs: Iterable[tuple[str, str]]) -> int:
    return sum(a[:1] + b[:1] not in ("su", "ua", "au") for a, b in pairs)


def _missing(numbers: list[int]) -> int:
    return sum(max(b - a - 1, 0) for a, b in pairwise(numbers))


def repair_report(turns: DataFrame, part_rows: int = 200_000, piece_rows: int = 2000) -> DataFrame:
    """One row per conversation: faults found, cost and letters of the edits, and a checksum of the repaired conversation.

    ``gaps`` counts turn numbers missing between the first and the last, ``illegal`` neighbouring
    roles that can't follow each other. The checksum is over ``role:text`` lines. It needs all lines in order, so
    a very long conversation streams through one task in pieces, never held as a whole.
    Input rows are treated as in ``repair_turns``.
    """
    rows, cuts = _in_parts(turns, part_rows)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for key, run in _runs(batches):
            numbers = [r["turn"] for r in run if r["turn"] is not None]
            piece = {"low": min(numbers, default=None), "high": max(numbers, default=None), "gaps": _missing(numbers),
                     **{f: sum(r["fault"] == f for r in run) for f in ("blank", "duplicate", "truncated")},
                     "illegal": _illegal(pairwise(r["role"] for r in run)), "first": run[0]["role"], "last": run[-1]["role"]}
            repaired = _repaired(key, run, cuts)
            for step in count():
                some = list(islice(repaired, piece_rows))
                if not some:
                    break
                kept = [f"{r['role']}:{r['text']}" for r in some if r["edit"] != "D"]
                yield {"conv_id": key[0], "row_id": run[0]["row_id"], "step": step, **piece, "audit": "".join(r["edit"] for r in some),
                       "cost": sum(_COST[r["edit"]] + TRUNCATED * (r["fault"] == "truncated" and r["edit"] != "D") for r in some),
                       "lines": "\n".join(kept).encode() if kept else None}
                piece = {}

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for conv_id, found in groupby(_rows(batches), key=lambda r: r["conv_id"]):
            total, high, last, audit, text, begun = Counter(), None, None, [], hashlib.sha256(), False
            for p in found:
                total.update({k: p[k] or 0 for k in (*SUMMED, "gaps")})
                if p["low"] is not None:
                    total["gaps"] += 0 if high is None else _missing([high, p["low"]])
                    high = p["high"]
                if p["first"] is not None:
                    total["illegal"] += 0 if last is None else _illegal([(last, p["first"])])
                    last = p["last"]
                audit.append(p["audit"])
                if p["lines"] is not None:
                    text.update(b"\n" * begun + p["lines"])
                    begun = True
            yield {"conv_id": conv_id, **total, "audit": "".join(audit), "repaired_sha256": text.hexdigest()}

    parts = _map(rows, pieces, PIECE)
    return _map(parts.repartition("conv_id").sortWithinPartitions("conv_id", "row_id", "step"), join, REPORT)
