"""Conversation repair against a plain search over all edits."""

from __future__ import annotations

import random
from collections import defaultdict
from functools import cache
from hashlib import sha256

import numpy as np

from gridtrack.llm import dialogue

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FIELDS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")


def plain_repair(rows: list[tuple]) -> tuple:
    """The expected fields of one conversation, given as (turn, role, text) in order."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    faults, seen = [], set()
    for _, role, text in rows:
        bare = text.strip(" \t\n\x0b\f\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    @cache
    def best(i: int, last: str, inserted: int) -> tuple[int, str, tuple]:
        wanted = "user" if last != "u" else "assistant"
        ways = [(0, "", ())] if i == len(rows) and last in ("", "a") else []
        steps = [(5, "I", i, wanted, "")] if inserted < 2 else []
        if i < len(rows):
            _, role, text = rows[i]
            steps.append((2, "D", i + 1, None, None))
            if faults[i] in ("", "truncated"):
                more = 5 if faults[i] else 0
                steps.append((1 + more, "R", i + 1, wanted, text))
                if role[:1] and role[0] in follows[last]:
                    steps.append((more, "K", i + 1, role, text))
        for cost, edit, to, role, text in steps:
            rest = best(to, last if role is None else role[0], inserted + 1 if edit == "I" else 0)
            ways.append((cost + rest[0], edit + rest[1], (() if role is None else (f"{role}:{text}",)) + rest[2]))
        return min(ways, default=(10**6, "", ()))

    cost, audit, lines = best(0, "", 0)
    turns = {t for t, _, _ in rows} - {None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, *(faults.count(x) for x in ("blank", "duplicate", "truncated")), illegal, cost, audit, sha256("\n".join(lines).encode()).hexdigest())


def test_repair_equals_a_plain_search(spark):
    # Made-up turns with every fault, odd roles, gaps, nulls and repeated rows.
    pick = random.Random(5)
    conversations = defaultdict(list)
    for conv in range(400):
        for turn in range(pick.choice([1, 2, 3, 5, 9])):
            role = pick.choice(["user", "assistant"] * 6 + ["system", "tool", "", None, "useful"]) if pick.random() < 0.4 else ("user", "assistant")[turn % 2]
            text = pick.choice(["", " \n", None, "Cut off", "Yes.\t", "Ünd?"]) if pick.random() < 0.3 else f"Turn {turn}{pick.choice(['.', '.', '!', ''])}"
            conversations[conv] += [(None if pick.random() < 0.03 and not any(t is None for t, *_ in conversations[conv]) else 2 * turn, role, text)] * pick.choice([1] * 9 + [2])
    rows = [(conv, *row) for conv, turns in conversations.items() for row in turns]
    pick.shuffle(rows)
    got = {r["conv_id"]: tuple(r[f] for f in FIELDS) for r in dialogue.repair(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = {conv: plain_repair(sorted(turns, key=lambda x: (x[0] is not None, x[0] or 0))) for conv, turns in conversations.items()}
    assert got == want


def test_sections_of_a_long_conversation_join_up():
    pick = random.Random(6)
    codes = bytes(65 + 4 * pick.choice([0, 0, 0, 1, 3]) + pick.randrange(4) for _ in range(3000))
    costs = dialogue.Costs()
    cost, cases = costs.of(codes)
    arcs = np.array(costs.arcs)
    whole, state, parts = dialogue.least_audits(arcs, [cases], [0])[0][0], 0, []
    for at in range(0, len(cases), 97):
        (part,), (state,) = dialogue.least_audits(arcs, [cases[at : at + 97]], [state])
        parts.append(part)
    assert "".join(parts) == whole and dialogue.cheapest_repairs([codes]) == [(cost, whole)]


def test_listed_conversations_without_turns_and_empty_tables(spark):
    turns = spark.createDataFrame([(None, 1, "user", "Hello."), (2, 1, "user", None)], SCHEMA)
    listed = spark.createDataFrame([(2,), (7,), (None,), (7,)], "conv_id bigint")
    nothing = sha256(b"").hexdigest()
    got = {r["conv_id"]: tuple(r)[1:] for r in dialogue.repair(turns, listed).collect()}
    assert got == {None: (0, 0, 0, 0, 0, 2, "D", nothing), 2: (0, 1, 0, 0, 0, 2, "D", nothing), 7: (0, 0, 0, 0, 0, 0, "", nothing)}
    assert dialogue.repair(turns.limit(0)).count() == 0
