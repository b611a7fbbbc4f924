"""Conversation repair against an exhaustive search, on made-up and deliberately damaged turns."""

import hashlib
import itertools
from functools import lru_cache

import pytest

from spells.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, part string"
MAY_FOLLOW = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(rows):
    """(blank, duplicate, truncated, illegal, cost, audit, checksum) by trying every edit everywhere."""
    faults, seen = [], set()
    for role, text in rows:
        words = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "fine" if words[-1] in ".!?" else "truncated")
        seen.add((role, text))

    @lru_cache(None)
    def best(i, last, inserted):
        found = [(0, "", ())] if i == len(rows) and last in ("", "a") else []

        def then(cost, edit, line, rest):
            if rest:
                found.append((cost + rest[0], edit + rest[1], line + rest[2]))

        new = "assistant" if last == "u" else "user"
        if i < len(rows):
            role, text = rows[i]
            then(2, "D", (), best(i + 1, last, 0))
            if faults[i] in ("fine", "truncated"):
                extra = 5 * (faults[i] == "truncated")
                if role and role[0] in MAY_FOLLOW[last]:
                    then(extra, "K", (f"{role}:{text}",), best(i + 1, role[0], 0))
                then(1 + extra, "R", (f"{new}:{text}",), best(i + 1, new[0], 0))
        if inserted < 3:
            then(5, "I", (f"{new}:",), best(i, new[0], inserted + 1))
        return min(found, key=lambda f: f[:2], default=None)

    cost, audit, lines = best(0, "", 0)
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
    return (*map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.fixture(scope="module")
def turns():
    """Every sequence of up to three of seven turns, and two long conversations with turns that recur."""
    kinds = [("system", "Be kind."), ("user", "Why?"), ("user", "and then"), ("assistant", "So."), ("assistant", " \n"),
             ("tool", "42."), (None, None)]
    made = [[*c] for n in (1, 2, 3) for c in itertools.product(kinds, repeat=n)]
    made += [[(("user", "assistant")[(i + i // 9) % 2], f"{i % 70}{'.' if i % 5 else ''}") for i in range(150)], [("user", "Hi.")] * 90]
    return [(c, i, role, text, "clash") for c, rows in enumerate(made) for i, (role, text) in enumerate(rows)]


@pytest.mark.parametrize("block_turns", [1024, 7])
def test_repairs_are_the_cheapest_and_least(spark, turns, monkeypatch, block_turns):
    monkeypatch.setattr(conversations, "BLOCK_TURNS", block_turns)
    df = spark.createDataFrame(turns, SCHEMA).repartition(5)
    got = {r.conv_id: tuple(r)[2:] for r in conversations.repair_report(df, df).collect()}
    of = {}
    for c, _, role, text, _ in turns:
        of.setdefault(c, []).append((role or " ", text or " "))
    assert got == {c: cheapest(tuple(rows)) for c, rows in of.items()}


def test_gaps_missing_numbers_and_conversations_without_turns(spark):
    df = spark.createDataFrame([(1, 2, "user", "A.", ""), (1, 5, "assistant", "B.", ""), (1, 5, "user", "", ""),
                                (2, None, "user", "A.", ""), (2, None, "assistant", "B.", "")], SCHEMA)
    listed = spark.createDataFrame([(1,), (1,), (2,), (3,)], "conv_id long")
    got = {r.conv_id: (r.gaps, r.blank, r.cost, r.audit) for r in conversations.repair_report(df, listed).collect()}
    assert got == {1: (2, 1, 2, "KKD"), 2: (0, 0, 2, "RR"), 3: (0, 0, 0, "")}


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversations.repair(none).collect() == [] and conversations.repair_report(none, none).collect() == []
