"""Conversation repair against a search over all edits."""

import random
from functools import lru_cache

import pytest

from fareflow.llm import conversations as cv

SCHEMA = "conv_id long, turn long, role string, text string, piece int, hash string"


def cheapest(rows):
    """Least cost and, among equals, the least edits of messages given as (role, text, fault)."""

    @lru_cache(None)
    def rest(at, state, inserted=0):
        due = "a" if state == "u" else "u"
        options = [] if inserted == 2 else [(3 + c, "I" + e) for c, e in [rest(at, due, inserted + 1)]]
        if at == len(rows):
            return min(options + [(0, "")] * (state in ("", "a")), default=(99, ""))
        role, _, fault = rows[at]
        ways = [(4, "D", state)]
        if fault not in ("blank", "duplicate"):
            extra = 3 * (fault == "truncated")
            ways.append((3 + extra, "R", due))
            if role[:1] == due or (role[:1] == "s" and state == ""):
                ways.append((extra, "K", role[:1]))
        for cost, edit, to in ways:
            more, edits = rest(at + 1, to)
            options.append((cost + more, edit + edits))
        return min(options)

    return rest(0, "")


def expected(rows):
    seen, found = set(), []
    for _, role, text in sorted(((t is not None, t or 0), r or " ", x or " ") for t, r, x in rows):
        end = text.rstrip(" \t\n\x0b\f\r")[-1:]
        fault = ("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))
        found.append((role, text, fault))
    cost, edits = cheapest(tuple(found))
    said, state, at = [], "", 0
    for edit in edits:
        due = "assistant" if state == "u" else "user"
        if edit in "KR":
            said.append((found[at][0] if edit == "K" else due, found[at][1]))
        elif edit == "I":
            said.append((due, ""))
        at += edit != "I"
        state = said[-1][0][:1] if said else ""
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(found, found[1:])]
    return (*(sum(f == k for *_, f in found) for k in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, edits, said)


@pytest.mark.parametrize("batch", [10_000, 2])
def test_same_as_trying_all_edits(spark, batch):
    """Chat turns are made up for the test; small batches cut conversations into many pieces."""
    draw = random.Random(7)
    roles = ["user"] * 4 + ["assistant"] * 3 + ["system", "tool", "", None]
    texts = ["Yes.", "No!", "And\n", "", " \t", None, "Why? ", "So what", "é", "Ok."]
    rows = [(c, draw.choice([None, *range(9)]), draw.choice(roles), draw.choice(texts) if draw.random() < 0.5
             else f"Text {draw.randint(0, 99)}{draw.choice(['.', ''])}", 1, "x")
            for c in [None, *range(40)] for _ in range(draw.randint(1, 12))]
    rows += [(100, i, "user", f"Again {i}.", 1, "x") for i in range(41)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    got = {}
    pieces = 0
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for r in sorted(cv.repair_conversations(frame).collect(), key=lambda r: r.piece):
        sums = (r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.edits, [tuple(m) for m in r.messages])
        got[r.conversation] = tuple(a + b for a, b in zip(got[r.conversation], sums)) if r.conversation in got else sums
        pieces += 1
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert pieces > 150 if batch == 2 else pieces < 60
    for c in {r[0] for r in rows}:
        assert got[c] == expected([r[1:4] for r in rows if r[0] == c]), c


def test_no_messages(spark):
    assert cv.repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
