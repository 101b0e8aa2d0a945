"""Conversation repair against a plain search over whole edit strings; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

from tidemark.llm.conversation_repair import repair_codes, repair_conversations

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """Cost, letters and repaired lines of ``turns`` (role, fault), in order of cost, then letters."""
    heap, seen = [(0, "", 0, "", [])], set()
    while heap:
        cost, letters, at, last, lines = heapq.heappop(heap)
        if at == len(turns) and last in ("", "a"):
            return cost, letters, lines
        if (at, last) in seen:
            continue
        seen.add((at, last))
        made = FOLLOWS[last][-1]
        heapq.heappush(heap, (cost + 3, letters + "I", at, made, [*lines, (ROLES[made], None)]))
        if at < len(turns):
            role, fault = turns[at]
            heapq.heappush(heap, (cost + 4, letters + "D", at + 1, last, lines))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                heapq.heappush(heap, (cost + 3 + extra, letters + "R", at + 1, made, [*lines, (ROLES[made], at)]))
                if role[:1] and role[:1] in FOLLOWS[last]:
                    heapq.heappush(heap, (cost + extra, letters + "K", at + 1, role[:1], [*lines, (role, at)]))
    raise AssertionError


def expected(rows: list[tuple]) -> tuple:
    """What the repair reports for one conversation's (turn, role, text)."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        bare = text.rstrip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    turns = [r[0] for r in rows if r[0] is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    cost, letters, lines = cheapest([(row[1], fault) for row, fault in zip(rows, faults, strict=True)])
    text = "\n".join(f"{role}:{'' if at is None else rows[at][2]}" for role, at in lines)
    counts = (faults.count("blank"), faults.count("duplicate"), faults.count("truncated"))
    return gaps, *counts, illegal, cost, letters, hashlib.sha256(text.encode()).hexdigest()


def test_long_conversations_get_the_first_of_the_cheapest_repairs():
    rng = random.Random(1)
    for n in (0, 1, 2, 3, 5, 9, 33, 90):
        for _ in range(60):
            codes = "".join(rng.choice("suaxSUAOouauauaua") for _ in range(n))
            turns = [(c.lower(), "blank" if c == "x" else "truncated" if c.isupper() else "") for c in codes]
            assert repair_codes(codes) == cheapest(turns)[:2], codes


def test_conversations_of_odd_rows(spark):
    """Nulls, repeated rows, equal turns, unknown roles, a column with a clashing name."""
    rng = random.Random(2)
    texts = ["Yes.", "No", "Why?  \n", " \t\n", "", None, "é!", "…", "Long " * 5000 + "."]
    roles = ["user", "assistant", "system", "tool", "", None, "User"]
    rows = []
    for conv in range(120):
        for turn in range(rng.randint(1, 12)):
            pick = rng.random() < 0.7
            role = ROLES["ua"[turn % 2]] if pick else rng.choice(roles)
            rows.append((conv, rng.choice([turn, turn, turn + 1, None]), role, f"{turn}." if pick else rng.choice(texts), "clash"))
            rows += [rows[-1]] * (rng.random() < 0.1)
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, audit string")
    found = {r[0]: tuple(r[1:]) for r in repair_conversations(table.repartition(5)).collect()}
    assert found == {k: expected([r[1:4] for r in rows if r[0] == k]) for k in range(120)}


def test_conversations_without_turns(spark):
    ids = spark.createDataFrame([(1,), (1,), (None,), (3,)], "conv_id bigint")
    turns = spark.createDataFrame([(None, 0, "user", "Hi."), (1, 4, "tool", "x")], "conv_id bigint, turn int, role string, text string")
    found = {r.conv_id: tuple(r[1:]) for r in repair_conversations(turns, ids).collect()}
    assert found == {
        1: expected([(4, "tool", "x")]),
        None: expected([(0, "user", "Hi.")]),
        3: (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest()),
    }
    assert repair_conversations(turns.limit(0)).count() == 0
