"""Repair the turn structure of conversations with the cheapest edits.

A repaired conversation is a system message or none, then user and assistant in turn,
ending with the assistant.  What has been written so far is in one of four states:
nothing, a system message, a user message last, an assistant message last.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DELETE_COST, REROLE_COST, INSERT_COST, TRUNCATED_COST = 2, 1, 5, 5
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_FAR = 1 << 60
# The state after a message whose role starts with the letter.
_AFTER = {("s", NOTHING): SYSTEM, ("u", NOTHING): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
_NEXT = {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER, USER: ASSISTANT}
LETTERS = "sua"
SOUND, TRUNCATED, DOOMED, END = 0, 4, 8, 12


def _moves(code: int) -> list[list[tuple[int, int, str]]]:
    """For each state after a message, the states before it with the cost and letters of the edits.

    ``code`` is the message's role (0 to 2 for ``LETTERS``, 3 for any other) plus its fault.
    Insertions come before the message that follows them; ``END`` stands behind the last one.
    """
    letter = LETTERS[code % 4] if code < END and code % 4 < 3 else ""
    fault = code // 4 * 4
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for before in range(4):
        state, edits = before, ""
        for _ in range(3):
            spent = len(edits) * INSERT_COST
            options = [(state, DELETE_COST, "D")]
            if fault == END:
                options = [(NOTHING, 0, "")] if state in (NOTHING, ASSISTANT) else []
            elif fault != DOOMED:
                extra = TRUNCATED_COST if fault == TRUNCATED else 0
                options.append((_NEXT[state], REROLE_COST + extra, "R"))
                if (letter, state) in _AFTER:
                    options.append((_AFTER[letter, state], extra, "K"))
            for after, cost, edit in options:
                key = before, after
                best[key] = min(best.get(key, (_FAR, "")), (spent + cost, edits + edit))
            state, edits = _NEXT[state], edits + "I"
    return [[(b, *best[b, a]) for b in range(4) if (b, a) in best] for a in range(4)]


_MOVES = [_moves(code) for code in range(END + 1)]


def _forward(codes: bytes, start: int) -> tuple[list[int], list[int]]:
    """The least cost of reaching each state from ``start``, and the order of the least edits that do."""
    costs, ranks = [_FAR] * 4, [0] * 4
    costs[start] = 0
    for code in codes:
        step = [min(((costs[b] + cost, ranks[b], edits) for b, cost, edits in moves), default=(_FAR, 0, ""))
                for moves in _MOVES[code]]
        costs = [min(s[0], _FAR) for s in step]
        order = sorted(range(4), key=lambda a: step[a][1:])
        for rank, state in enumerate(order):
            ranks[state] = rank
    return costs, ranks


def _backward(codes: bytes, end: int) -> list[int]:
    """The least cost from each state to ``end``."""
    costs = [_FAR] * 4
    costs[end] = 0
    for code in reversed(codes):
        earlier = [_FAR] * 4
        for after, moves in enumerate(_MOVES[code]):
            for before, cost, _ in moves:
                earlier[before] = min(earlier[before], costs[after] + cost)
        costs = earlier
    return costs


def cheapest_edits(codes: bytes, start: int = NOTHING, end: int = NOTHING) -> tuple[int, str]:
    """The cost and the letters of the cheapest edits; of equally cheap ones the least in ASCII order.

    ``codes`` holds one code per message and ``END``.  Cost vectors from both ends meet in the
    middle; the cheapest state there with the least edits before it splits the task in two.
    Two different edit texts that lead to the middle never begin alike to the end of one of
    them, so the part before the middle decides their order.  Memory stays in proportion to
    the number of messages.
    """
    if len(codes) == 1:
        return next((cost, edits) for before, cost, edits in _MOVES[codes[0]][end] if before == start)
    middle = len(codes) // 2
    costs, ranks = _forward(codes[:middle], start)
    rest = _backward(codes[middle:], end)
    crossing = min(range(4), key=lambda s: (costs[s] + rest[s], ranks[s]))
    left, right = cheapest_edits(codes[:middle], start, crossing), cheapest_edits(codes[middle:], crossing, end)
    return left[0] + right[0], left[1] + right[1]


def apply_edits(messages: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The repaired (role, text) messages: ``K`` keeps one, ``R`` changes its role, ``D`` drops it, ``I`` adds an empty one."""
    repaired: list[tuple[str, str]] = []
    given = iter(messages)
    for edit in edits:
        due = "assistant" if repaired and repaired[-1][0][:1] == "u" else "user"
        if edit == "I":
            repaired.append((due, ""))
            continue
        role, text = next(given)
        if edit != "D":
            repaired.append((role if edit == "K" else due, text))
    return repaired


def _repair(messages: list[dict]) -> dict:
    seen: set[tuple[str, str]] = set()
    codes = bytearray()
    counts = {"blank": 0, "duplicate": 0, "truncated": 0}
    for m in messages:
        key = m["role"], m["text"]
        fault = "blank" if m["blank"] else "duplicate" if key in seen else "truncated" if m["truncated"] else None
        seen.add(key)
        if fault:
            counts[fault] += 1
        place = LETTERS.find(m["role"][:1]) if m["role"] else -1
        codes.append((place if place >= 0 else 3) + (TRUNCATED if fault == "truncated" else DOOMED if fault else SOUND))
    initials = [m["role"][:1] for m in messages]
    cost, edits = cheapest_edits(bytes([*codes, END]))
    repaired = apply_edits([(m["role"], m["text"]) for m in messages], edits)
    return counts | {"illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
                     "cost": cost, "audit": edits, "repaired": [{"role": r, "text": t} for r, t in repaired]}


_RESULT = ("struct<blank:long,duplicate:long,truncated:long,illegal:long,cost:long,audit:string,"
           "repaired:array<struct<role:string,text:string>>>")


def _repairs(conversations: pa.Array) -> pa.Array:
    message = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    kind = pa.struct([*((n, pa.int64()) for n in ("blank", "duplicate", "truncated", "illegal", "cost")),
                      ("audit", pa.string()), ("repaired", message)])
    return pa.array([_repair(c.as_py()) for c in conversations], kind)


def _text(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(" "))


def repair(messages: DataFrame) -> DataFrame:
    """Every conversation with its faults, the cheapest edits that repair it and the repaired messages.

    ``messages`` holds ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out.  They are
    taken by turn, nulls first, and by role and text where turns repeat; a null role or text is
    one space.  The first fault of a message counts: it is ``blank``, a ``duplicate`` of an earlier
    one, or ``truncated`` (its last character does not end a sentence).  ``gaps`` counts missing
    turn numbers and ``illegal`` neighbours whose roles cannot follow each other.

    Returns one row per ``conv_id``, null included: ``gaps``, ``blank``, ``duplicate``, ``truncated``,
    ``illegal``, ``cost``, ``audit`` (one letter per edit, see ``apply_edits``) and ``repaired`` (an array
    of ``role`` and ``text``).  No messages give no rows.  A conversation is one value of the
    result, so one task holds it.
    """
    ends = F.right(F.rtrim(F.translate("text", "\t\n\x0b\f\r", "     ")), F.lit(1))
    told = messages.select("conv_id", F.col("turn").cast("long").alias("turn"), _text("role").alias("role"), _text("text").alias("text"))
    told = told.select("conv_id", F.struct("turn", "role", "text", (ends == "").alias("blank"),
                                           (~ends.isin(".", "!", "?")).alias("truncated")).alias("m"))
    turn = F.col("m.turn")
    gaps = F.coalesce(F.max(turn) - F.min(turn) + 1 - F.size(F.array_distinct(F.collect_list(turn))), F.lit(0))
    return (told.groupBy("conv_id").agg(gaps.cast("long").alias("gaps"), F.sort_array(F.collect_list("m")).alias("messages"))
            .select("conv_id", "gaps", F.arrow_udf(_repairs, _RESULT)("messages").alias("r")).select("conv_id", "gaps", "r.*"))
