"""Conversation repair against a search through all edits. All chat turns are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

from oratio.llm import conversation_repair as cr

SOUND = re.compile("(s?(ua)+)?")


def by_search(messages):
    """Try all edits of each message, with up to two inserts before it and at the end."""
    best = []
    choices = []
    for role, must_go, cut_off in messages:
        kept = [] if must_go else [("K", role[:1] or "?", 5 * cut_off), ("R", "u", 1 + 5 * cut_off), ("R", "a", 1 + 5 * cut_off)]
        choices.append([("", "", 0), ("I", "u", 5), ("I", "a", 5), ("II", "ua", 10), ("II", "au", 10)])
        choices.append([("D", "", 2), *kept])
    choices.append([("", "", 0), ("I", "u", 5), ("I", "a", 5), ("II", "ua", 10)])
    for edits in itertools.product(*choices):
        if SOUND.fullmatch("".join(e[1] for e in edits)):
            best.append((sum(e[2] for e in edits), "".join(e[0] for e in edits)))
    return min(best)


def test_edits_are_the_cheapest():
    draw = random.Random(3)
    for _ in range(250):
        messages = [(draw.choice(["user", "assistant", "system", "tool", ""]), draw.random() < 0.2, draw.random() < 0.3) for _ in range(draw.randrange(4))]
        assert cr.cheapest_edits(messages) == by_search(messages)
    # Without inserts, which longer conversations hardly need, more messages can be searched.
    for roles in itertools.product("usa", repeat=6):
        cost, edits = cr.cheapest_edits([(r, False, False) for r in roles])
        made = cr.apply_edits([(r, "") for r in roles], edits)
        assert SOUND.fullmatch("".join(m[0][:1] for m in made)) and cost == sum(cr.COSTS[e] for e in edits)


def test_long_conversations_take_time_in_proportion():
    assert cr.cheapest_edits([("user", False, False)] * 30_000) == (15_000, "KR" * 15_000)


def test_conversations(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"), (1, 4, "assistant", "Hi!\n"),
        (2, None, "user", "Cut"), (2, 3, None, None),
        (3, 0, "assistant", "First."),
        (4, 0, "user", "Why?"), (4, 1, "user", "Because."),
    ]
    conversations = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn long, role string, text string, messages string, cost int")
    found = {r.conv_id: r for r in cr.repair_conversations(conversations).collect()}
    assert {k: tuple(r)[1:8] for k, r in found.items()} == {
        1: (2, 0, 1, 0, 1, 2, "KKDK"), 2: (0, 1, 0, 1, 1, 4, "DD"), 3: (0, 0, 0, 0, 0, 2, "D"), 4: (0, 0, 0, 0, 1, 1, "KR")
    }
    assert [tuple(m) for m in found[4].messages] == [("user", "Why?", "K"), ("assistant", "Because.", "R")]
    assert cr.repair_conversations(conversations.limit(0)).count() == 0


def test_groups_survive_batches(spark):
    rows = [(i % 50, i // 50, "ua"[i // 50 % 2], "Yes.") for i in range(50 * 400)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        found = cr.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(found) == 50 and all(r.duplicate == 398 and r.audit == "KK" + "D" * 398 for r in found)
