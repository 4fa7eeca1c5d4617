"""Repairs equal the cheapest ones found by trying all edits. All chat turns here are made up for the tests."""

from __future__ import annotations

import functools
import hashlib
import random

import pytest

from sirenworks.llm import conversation_repair as repair

DUE = {"": "user", "s": "user", "u": "assistant", "a": "user"}


def cheapest(rows: list[tuple[str, str]]) -> tuple[int, str, str]:
    """(cost, letters, digest) by trying every edit of every turn."""
    seen, faults = set(), []
    for row in rows:
        said = row[1].strip(repair.WHITE)
        faults.append("delete" if not said or row in seen else "" if said[-1] in ".!?" else "cut")
        seen.add(row)

    @functools.cache
    def best(i: int, state: str, inserted: int = 0) -> tuple:
        options = [(0, "", ())] if i == len(rows) and state in ("", "a") else []
        due = DUE[state]

        def add(letter: str, price: int, then: tuple, turn: tuple = ()) -> None:
            options.append((price + then[0], letter + then[1], turn + then[2]))

        if inserted < 3:
            add("I", 3, best(i, due[0], inserted + 1), ((due, ""),))
        if i < len(rows):
            role, text = rows[i]
            add("D", 4, best(i + 1, state))
            if faults[i] != "delete":
                extra = 3 if faults[i] else 0
                add("R", 3 + extra, best(i + 1, due[0]), ((due, text),))
                if role[:1] == due[0] or (role[:1] == "s" and state == ""):
                    add("K", extra, best(i + 1, role[:1]), (rows[i],))
        return min(options, default=(10**6, "", ()))

    cost, letters, turns = best(0, "")
    return cost, letters, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in turns).encode()).hexdigest()


def made_up_turns(n: int) -> list[tuple]:
    rng = random.Random(4)
    texts = ["Yes.", "No!", "Why?", "cut off", " ", "", "ends. \n", "a b c.", None]
    rows = []
    for conversation in range(n):
        length = 60 if conversation == 3 else rng.randint(1, 9)
        for turn in range(length):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            text = rng.choice(texts) if rng.random() < 0.6 else f"Number {turn}."
            rows.append((conversation, None if rng.random() < 0.05 else turn, role, text, "x", 1))
    return rows


def results(frame) -> dict:
    ordered = repair.ordered_turns(frame)
    plans = repair.plan_repairs(ordered)
    digests = {r.conv_id: r.sha256 for r in repair.conversation_digests(repair.repaired_turns(ordered, plans)).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    return {r.conv_id: (r, digests.get(r.conv_id, nothing)) for r in repair.conversation_faults(ordered, plans).collect()}


@pytest.mark.parametrize("segment_bits", [16, 1])
def test_repairs_are_the_cheapest(spark, monkeypatch, segment_bits):
    monkeypatch.setattr(repair, "SEGMENT_BITS", segment_bits)
    rows = made_up_turns(80)
    found = results(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, at string, code int").repartition(5))
    assert len(found) == 80
    for conversation, (row, digest) in found.items():
        turns = [(r[1], r[2] or " ", " " if r[3] is None else r[3]) for r in rows if r[0] == conversation]
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        assert (row.cost, row.audit, digest) == cheapest([t[1:] for t in turns])
        numbers = [t[0] for t in turns if t[0] is not None]
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)


def test_faults_of_a_known_conversation(spark):
    rows = [("c", 0, "system", "Be kind."), ("c", 1, "user", "Hello"), ("c", 2, "user", " "), ("c", 4, "user", "Hello"), ("c", 5, "assistant", "Hi!")]
    ((row, _),) = results(spark.createDataFrame(rows, "conv_id string, turn int, role string, text string")).values()
    assert (row.gaps, row.blank, row.duplicate, row.truncated, row.illegal) == (1, 1, 1, 1, 2)
    assert (row.cost, row.audit) == (3 + 4 + 4, "KKDDK")


def test_no_conversations(spark):
    assert results(spark.createDataFrame([], "conv_id long, turn int, role string, text string")) == {}
