"""Conversation repair against all possible edits, on turns made up for the tests."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidewater.llm import turn_repair as T


def all_edits(messages, made="", cost=0, edits=""):
    """``cost, edits`` of every way to a valid row of role initials, with up to two messages inserted in a row."""
    if not messages and re.fullmatch("(s?(ua)+)?", made):
        yield cost, edits
    if edits[-2:] != "II":
        for role in "ua":
            yield from all_edits(messages, made + role, cost + 2, edits + "I")
    if messages:
        (initial, fault), rest = messages[0], messages[1:]
        yield from all_edits(rest, made, cost + 3, edits + "D")
        if fault not in ("blank", "duplicate"):
            flaw = int(fault == "truncated")
            yield from all_edits(rest, made + (initial or "?"), cost + flaw, edits + "K")
            for role in "ua":
                yield from all_edits(rest, made + role, cost + 2 + flaw, edits + "R")


def repaired(messages):
    found = list(T.cheapest_edits(messages))
    state = found[-1][2] if found else T.START
    return "".join(e for _, e, _ in found) + "I" * {T.SYSTEM: 2, T.USER: 1}.get(state, 0)


MESSAGES = st.lists(st.tuples(st.sampled_from(["s", "u", "a", ""]), st.sampled_from(["", "", "truncated", "blank", "duplicate"])), max_size=4)


@settings(max_examples=80, deadline=None)
@given(MESSAGES)
def test_edits_are_the_first_of_the_cheapest(messages):
    assert repaired(messages) == min(all_edits(messages))[1]


@settings(max_examples=200, deadline=None)
@given(st.lists(MESSAGES.filter(bool), min_size=1, max_size=5))
def test_parts_repaired_alone_give_the_same_edits(parts):
    states = [T.START, *T.states_at_cuts([[T.costs_from(s, p) for s in range(4)] for p in parts])]
    edits = [e for part, a, b in zip(parts, states, states[1:], strict=False) for _, e, _ in T.cheapest_edits(part, a, T._only(b))]
    whole = repaired([m for part in parts for m in part])
    assert "".join(edits) + "I" * {T.SYSTEM: 2, T.USER: 1}.get(states[-1], 0) == whole


TURNS = [(1, 0, "system", "Be kind."), (1, 1, "user", "Why?"), (1, 2, "assistant", "Because."), (1, 5, "user", "Why?"), (1, 6, "assistant", "No end"),
         (2, 3, "user", "Same."), (2, 3, "user", "Same."), (2, None, None, "Lost."), (3, 1, "user", None), (4, None, "tool", " \n"), (None, 1, "user", "Hi.")]


@pytest.fixture(scope="module")
def turns(spark):
    return spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id bigint, turn bigint, role string, text string, row_id string")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("sizes", [{}, {"part_rows": 1, "piece_rows": 1}])
def test_report(turns, sizes):
    # gaps, blank, duplicate, truncated, illegal, cost, edits
    assert {r[0]: tuple(r)[1:] for r in T.repair_report(turns, **sizes).collect()} == {
        1: (2, 0, 1, 1, 0, 6, "KKKDD", sha("system:Be kind.\nuser:Why?\nassistant:Because.")),
        2: (0, 0, 1, 0, 2, 7, "RRD", sha("user:Lost.\nassistant:Same.")),
        3: (0, 1, 0, 0, 0, 3, "D", sha("")),
        4: (0, 1, 0, 0, 0, 3, "D", sha(""))}


def test_repaired_turns(turns):
    found = T.repair_turns(turns).where("edit != 'D'").orderBy("row_id", "step")
    assert [tuple(r) for r in found.select("conv_id", "role", "text").collect()] == [
        (1, "system", "Be kind."), (1, "user", "Why?"), (1, "assistant", "Because."), (2, "user", "Lost."), (2, "assistant", "Same.")]
    answered = T.repair_turns(turns.where("text = 'Hi.' OR turn = 1 AND conv_id = 1").fillna({"conv_id": 9}))
    assert [(r.edit, r.role, r.text) for r in answered.orderBy("row_id", "step").collect()] == [
        ("K", "user", "Why?"), ("I", "assistant", ""), ("K", "user", "Hi."), ("I", "assistant", "")]


def test_no_turns(turns):
    assert T.repair_report(turns.limit(0)).count() == T.repair_turns(turns.limit(0)).count() == 0
