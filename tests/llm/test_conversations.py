"""Conversation repair against a search through all edits, and odd rows.  All turns are made up for the test."""

import hashlib
from itertools import product

import pytest

from tablekit.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def all_repairs(roles, faults, before="", added=0):
    """Every way to edit the turns into a legal conversation, as (cost, audit)."""
    if not roles and before in ("", "a"):
        yield 0, ""
    after = {"": "su", "s": "u", "u": "a", "a": "u"}[before]
    for new in "ua":
        if new in after and added < 2:
            yield from ((c + 2, "I" + a) for c, a in all_repairs(roles, faults, new, added + 1))
    if roles:
        yield from ((c + 3, "D" + a) for c, a in all_repairs(roles[1:], faults[1:], before, added))
        if faults[0] not in "bd":
            extra = faults[0] == "t"
            if roles[0] in after:
                yield from ((c + extra, "K" + a) for c, a in all_repairs(roles[1:], faults[1:], roles[0], 0))
            for new in "ua":
                if new in after:
                    yield from ((c + 2 + extra, "R" + a) for c, a in all_repairs(roles[1:], faults[1:], new, 0))


def test_the_cheapest_edits_are_found():
    turns = [*product("suao", ".t"), ("u", "b")]
    for length in range(4):
        for conversation in product(turns, repeat=length):
            roles, faults = "".join(r for r, _ in conversation), "".join(f for _, f in conversation)
            assert conversations.cheapest_edits(roles, faults) == min(all_repairs(roles, faults)), conversation


@pytest.fixture(scope="module")
def turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello!"), (1, 2, "assistant", "Hello. How are you?"),
        (2, 0, "user", " \t\n"), (2, 5, "assistant", "Yes."), (2, 6, "assistant", "Yes."), (2, 9, "user", "and then"),
        (3, None, None, "Who speaks?"), (3, 1, "assistant", "I do."), (3, 2, "user", None),
        (None, 0, "user", "Any news?"), (None, 1, "assistant", "None."),
        (4, 0, "user", ""),
        *[(5, i, "user" if i % 2 == 0 else "assistant", f"Line {i}.") for i in range(40)], (5, 7, "assistant", "Line 7."),
    ]
    return spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)


def results(turns):
    repaired, report = conversations.repair_conversations(turns)
    lines = {}
    for r in repaired.orderBy("span", "place").collect():
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    digests = {r.conv_id: r.sha256 for r in conversations.conversation_digests(repaired).collect()}
    assert digests == {i: hashlib.sha256("\n".join(x).encode()).hexdigest() for i, x in lines.items()}
    return lines, {r.conv_id: r for r in report.drop("pieces").collect()}


def test_turns_after_the_repair(turns, monkeypatch):
    lines, report = results(turns)
    assert lines[1] == ["system:Be kind.", "user:Hello!", "assistant:Hello. How are you?"] and report[1].cost == 0
    assert lines[2] == ["user:", "assistant:Yes."] and report[2].audit == "DIKDD"
    assert tuple(report[2])[1:7] == (6, 1, 1, 1, 1, 11)
    assert lines[3] == ["user:Who speaks?", "assistant:I do."] and report[3].audit == "RKD"
    assert lines[None] == ["user:Any news?", "assistant:None."]
    assert 4 not in lines and report[4].audit == "D"
    assert len(lines[5]) == 40 and report[5].duplicate == 1 and report[5].audit.count("K") == 40
    monkeypatch.setattr(conversations, "SPAN", 3)
    assert results(turns) == (lines, report)


def test_no_turns(turns):
    repaired, report = conversations.repair_conversations(turns.limit(0))
    assert repaired.count() == report.count() == conversations.conversation_digests(repaired).count() == 0
