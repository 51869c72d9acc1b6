"""Repair conversations whose roles don't alternate, or that hold blank, repeated or cut-off messages.

A sound conversation is empty, or an optional system message and then pairs of a user's and an
assistant's message. A parser for this grammar reads a conversation's messages and may keep,
delete or rerole each, or insert one that is missing. It follows all its stacks at once. These
share what lies below their tops, and of two with equal tops only the one with the smaller
(cost, edits) goes on, so the work grows with the number of messages and no repair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The grammar, by the initials of roles: conversation = empty | pairs | "s" pairs; pairs = pairs pair | pair;
# pair = "u" "a". Parser states: 0 start, 1 after "s", 2 after "u", 3 a first pair, 4 pairs after "s",
# 5 after "a", 6 pairs and one more pair, 7 pairs without "s".
SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 5, (4, "u"): 2, (7, "u"): 2}
#: What a finished rule becomes, and how many states it takes off the stack.
REDUCE = {3: ("pairs", 1), 5: ("pair", 2), 6: ("pairs", 2)}
GOTO = {(0, "pair"): 3, (1, "pair"): 3, (4, "pair"): 6, (7, "pair"): 6, (0, "pairs"): 7, (1, "pairs"): 4}
COMPLETE = {0, 4, 7}
#: Costs of the edits: keep, rerole, delete and insert; and of a cut-off message that stays.
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
CUT_OFF = 5
ENDS = ".!?"
BLANKS = " \t\n\v\f\r"
#: Characters of repaired text that a task holds before it passes them on.
HELD_CHARS = 8_000_000

Stack = tuple  # (state, stack below)
Message = tuple[str, str]  # role, text


def push(stack: Stack, initial: str) -> Stack | None:
    """The stack after one more message, with finished rules reduced; None where the grammar has no place for it."""
    if (state := SHIFT.get((stack[0], initial))) is None:
        return None
    stack = (state, stack)
    while stack[0] in REDUCE:
        made, length = REDUCE[stack[0]]
        for _ in range(length):
            stack = stack[1]
        stack = (GOTO[stack[0], made], stack)
    return stack


def missing_role(stack: Stack) -> str:
    """The role, user or assistant, that can follow; there is always just one."""
    return "user" if (stack[0], "u") in SHIFT else "assistant"


def _merge(heads: dict[int, tuple], head: tuple) -> bool:
    """Keep ``head`` if no other with the same top is better. Equal tops allow the same continuations here."""
    top = head[3][0]
    if top in heads and heads[top][:3] <= head[:3]:
        return False
    heads[top] = head
    return True


def _with_inserts(heads: dict[int, tuple]) -> dict[int, tuple]:
    """``heads`` and what inserting messages makes of them."""
    heads = dict(heads)
    open_heads = list(heads.values())
    while open_heads:
        cost, order, edits, stack, path = open_heads.pop()
        head = (cost + COSTS["I"], order, edits + "I", push(stack, missing_role(stack)[0]), path)
        if _merge(heads, head):
            open_heads.append(head)
    return heads


def cheapest_edits(messages: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """The least cost and the edits, one letter each, that make a conversation sound; of equal cost the least in ASCII order.

    A message is given by its role, whether it must go, and whether it is cut off.
    """
    # A head: cost, place among the heads' earlier edits in ASCII order, edits since then, stack, earlier edits as a linked list.
    heads = {0: (0, 0, "", (0, None), None)}
    for role, must_go, cut_off in messages:
        after: dict[int, tuple] = {}
        for cost, order, edits, stack, path in _with_inserts(heads).values():
            _merge(after, (cost + COSTS["D"], order, edits + "D", stack, path))
            if not must_go:
                stays = cost + CUT_OFF * cut_off
                if kept := push(stack, role[:1]):
                    _merge(after, (stays, order, edits + "K", kept, path))
                _merge(after, (stays + COSTS["R"], order, edits + "R", push(stack, missing_role(stack)[0]), path))
        # All edits so far end with one that takes a message, so none begins another and their order stays as it is.
        ranked = sorted(after.values(), key=lambda head: head[1:3])
        heads = {head[3][0]: (head[0], order, "", head[3], (head[4], head[2])) for order, head in enumerate(ranked)}
    cost, _, edits, _, path = min((h for h in _with_inserts(heads).values() if h[3][0] in COMPLETE), key=lambda head: head[:3])
    parts = [edits]
    while path:
        path, edits = path
        parts.append(edits)
    return cost, "".join(reversed(parts))


def apply_edits(messages: list[Message], edits: str) -> list[tuple[str, str, str]]:
    """The repaired messages as role, text and edit."""
    repaired, stack, rest = [], (0, None), iter(messages)
    for edit in edits:
        role, text = (missing_role(stack), "") if edit == "I" else next(rest)
        if edit != "D":
            role = missing_role(stack) if edit == "R" else role
            repaired.append((role, text, edit))
            stack = push(stack, role[:1])
    return repaired


def repair(turns: list[int | None], messages: list[Message]) -> tuple:
    """One conversation's faults, cost, edits and repaired messages, in the order of ``RESULT``."""
    seen: set[Message] = set()
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    judged = []
    for role, text in messages:
        last = text.rstrip(BLANKS)[-1:]
        fault = "blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ENDS else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        judged.append((role, fault in ("blank", "duplicate"), fault == "truncated"))
    known = {t for t in turns if t is not None}
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    initials = [role[:1] for role, _ in messages]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, edits = cheapest_edits(judged)
    made = [{"role": r, "text": t, "edit": e} for r, t, e in apply_edits(messages, edits)]
    return gaps, *faults.values(), illegal, cost, edits, made


RESULT = pa.schema(
    [(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [("audit", pa.string()), ("messages", pa.list_(pa.struct([(name, pa.string()) for name in ("role", "text", "edit")])))]
)


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """``conv_id``, turns and messages of one conversation after the other; its rows must lie together."""
    turns: list[int | None] = []
    messages: list[Message] = []
    current = None
    for batch in batches:
        for conv_id, turn, role, text in zip(*(batch[i].to_pylist() for i in range(4)), strict=True):
            if messages and conv_id != current:
                yield current, turns, messages
                turns, messages = [], []
            current = conv_id
            turns.append(turn)
            messages.append((role, text))
    if messages:
        yield current, turns, messages


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, rows, chars = [], [], 0

    def flushed() -> pa.RecordBatch:
        return pa.record_batch([pa.array(ids), *(pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), RESULT, strict=True))], ["conv_id", *RESULT.names])

    for conv_id, turns, messages in _conversations(batches):
        ids.append(conv_id)
        rows.append(repair(turns, messages))
        chars += sum(len(text) + 50 for _, text in messages)
        if chars > HELD_CHARS:
            yield flushed()
            ids, rows, chars = [], [], 0
    if rows:
        yield flushed()


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """One row for each conversation of ``conv_id, turn, role, text``, with its faults and its repaired messages.

    Messages follow by turn, null turns first, and within a turn by role and text. Each counts as
    ``blank``, ``duplicate`` (role and text seen earlier) or ``truncated`` (doesn't end with ``.``,
    ``!`` or ``?``), whichever fits first. ``gaps`` are turns missing between the first and the last, ``illegal``
    neighbours whose roles can't follow each other. ``audit`` has a letter for each edit: K keep, R rerole,
    D delete, I insert. Null roles and texts count as empty, rows with a null ``conv_id`` are one conversation, other
    columns are ignored, and an empty table gives no rows. A conversation becomes one row, so one task reads
    it, message by message in sorted order, and holds no other meanwhile.
    """
    kind = dict(conversations.select("conv_id").dtypes)["conv_id"]
    rows = conversations.select("conv_id", F.col("turn").cast("long"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    in_order = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    counts = ", ".join(f"{name} long" for name in RESULT.names[:6])
    return in_order.mapInArrow(_repaired, f"conv_id {kind}, {counts}, audit string, messages array<struct<role: string, text: string, edit: string>>")
