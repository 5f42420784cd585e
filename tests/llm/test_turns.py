"""Repairs of conversations against a search over all states that keeps the best list of edits for each."""

import hashlib
import random

import pytest

from skylane.llm import queries, turns

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def expected(rows):
    """(blank, duplicate, truncated, illegal, cost, audit, digest) for ordered (role, text) rows."""
    faults, seen = [], set()
    for role, text in rows:
        last = text.strip(" \t\n\v\f\r")[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else "")
        seen.add((role, text))

    def inserted(found):  # two more turns at most: a third would undo nothing
        for _ in range(2):
            for state, (cost, audit, out) in list(found.items()):
                new, option = NEXT[state], (cost + 3, audit + "I", [*out, NAMES[NEXT[state]] + ":"])
                found[new] = min(found.get(new, option), option)
        return found

    found = inserted({"": (0, "", [])})
    for (role, text), fault in zip(rows, faults):
        after = {}
        for state, (cost, audit, out) in found.items():
            options = [(state, cost + 4, audit + "D", out)]
            if fault not in ("blank", "duplicate"):
                extra, due = 3 * (fault == "truncated"), NEXT[state]
                options.append((due, cost + 3 + extra, audit + "R", [*out, f"{NAMES[due]}:{text}"]))
                if role[:1] in ("", due) or (state, role[:1]) == ("", "s"):
                    options.append((role[:1] or state, cost + extra, audit + "K", [*out, f"{role}:{text}"]))
            for new, *option in options:
                after[new] = min(after.get(new, tuple(option)), tuple(option))
        found = inserted(after)
    cost, audit, out = min(found[s] for s in ("", "a") if s in found)
    initials = [role[:1] for role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return (*(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())


@pytest.mark.parametrize("segment_bits", [1, turns.SEGMENT_BITS])
def test_repairs_equal_an_exhaustive_search(spark, monkeypatch, segment_bits):
    monkeypatch.setattr(turns, "SEGMENT_BITS", segment_bits)
    rng = random.Random(segment_bits)
    roles, texts = ["user", "assistant", "assistant", "user", "system", "tool", ""], ["Yes.", "No!", "", " \n", "and so", "Why? ", "é"]  # made-up turns
    conversations = {c: [(rng.choice(roles), rng.choice([*texts, f"Turn {t}."])) for t in range(rng.randrange(1, 14))] for c in range(250)}
    rows = [(c, t, role, text, 1) for c, found in conversations.items() for t, (role, text) in enumerate(found)]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit int").repartition(5)
    got = {r.conv_id: tuple(r)[2:] for r in queries.conversation_repairs(frame, frame).collect()}
    assert got == {c: expected(found) for c, found in conversations.items()}


def test_nulls_repeats_and_conversations_without_turns(spark):
    rows = [
        (1, None, "user", "Hi."), (1, None, "user", "Hi."), (1, 4, "assistant", "Yes."), (1, 7, None, None), (None, 1, "user", "Lost."),
        (2, None, "user", None),
    ]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(1,), (2,), (3,), (3,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:-1] for r in queries.conversation_repairs(frame, ids).collect()}
    assert got == {1: (2, 1, 1, 0, 2, 8, "KDKD"), 2: (0, 1, 0, 0, 0, 4, "D"), 3: (0, 0, 0, 0, 0, 0, "")}
    assert queries.conversation_repairs(frame.limit(0), ids.limit(0)).collect() == []
