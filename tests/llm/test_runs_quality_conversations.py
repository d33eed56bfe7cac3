"""Periodic runs, text quality and conversation repair against brute force, on rows made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tableworks.llm import periodic, quality
from tableworks.llm.conversations import apply_edits, cheapest_edits, repair


def runs_by_comparison(words, least=6, exponent=4):
    found = set()
    for period in range(1, len(words) // exponent + 1):
        same = [words[i] == words[i + period] for i in range(len(words) - period)] + [False]
        start = 0
        for i, equal in enumerate(same):
            if equal:
                continue
            length = i - start + period
            own = words[start:start + length]
            shorter = any(own[p:] == own[:length - p] for p in range(1, period))
            if i > start and length >= max(least, exponent * period) and not shorter:
                found.add((start, length, period))
            start = i + 1
    return sorted(found)


def made_up_words(rng):
    words = rng.choices("abcd"[:rng.randint(1, 4)], k=rng.randint(0, 70))
    if len(words) > 8:
        period = rng.randint(1, 12)
        for i in range(rng.randrange(len(words)) + period, len(words)):
            words[i] = words[i - period]
    return words


def test_runs_match_brute_force():
    rng = random.Random(1)
    for _ in range(1500):
        words = made_up_words(rng)
        numbers = np.array([ord(w) - 97 for w in words], np.int32)
        assert [tuple(r) for r in periodic.find_runs(numbers).tolist()] == runs_by_comparison(words)


@pytest.mark.parametrize("block", [periodic.BLOCK_WORDS, 40])
def test_collapsed_texts(spark, block, monkeypatch):
    monkeypatch.setattr(periodic, "BLOCK_WORDS", block)
    rng = random.Random(2)
    texts = [" ".join(made_up_words(rng)) for _ in range(60)]
    texts += [None, "", " \t\n", "x", "so " * 30_000 + "end", "a b " * 9, *texts[:3]]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)] + [(None, "no " * 7, "x", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, collapsed string")
    got = periodic.collapse_runs(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        words = (rows[-1] if r.doc_id is None else rows[r.doc_id])[1]
        words = (words or "").encode().split()
        expected = runs_by_comparison(words) if len(words) < 100 else [(0, 30_000, 1)]
        gone = {k for start, length, period in expected for k in range(start + period, start + length)}
        assert [tuple(x) for x in r.runs] == expected and r.n_words == len(words)
        assert r.collapsed == b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
    assert periodic.collapse_runs(docs.limit(0)).count() == 0


def least_edits(messages):
    """Cost and letters of the cheapest repair, by trying every edit of every message."""
    best = {"": (0, "")}
    after = {"": "su", "s": "u", "u": "a", "a": "u"}

    def offer(table, last, cost, edits):
        table[last] = min(table.get(last, (10 ** 9, "")), (cost, edits))

    def with_insertions(table):
        table = dict(table)
        for _ in range(3):
            for last, (cost, edits) in list(table.items()):
                offer(table, after[last][-1], cost + 5, edits + "I")
        return table

    for role, fault in messages:
        step = {}
        for last, (cost, edits) in with_insertions(best).items():
            offer(step, last, cost + 2, edits + "D")
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                offer(step, after[last][-1], cost + 1 + extra, edits + "R")
                if role[:1] and role[0] in after[last]:
                    offer(step, role[0], cost + extra, edits + "K")
        best = step
    return min(v for last, v in with_insertions(best).items() if last in ("", "a"))


def test_repairs_match_brute_force(spark):
    rng = random.Random(3)
    rows, expected = [], {}
    for conv in range(400):
        messages = []
        for turn in range(rng.randint(1, 9)):
            # Made-up chat turns, some of them empty, cut short or repeated.
            role = rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None])
            text = rng.choice(["Yes.", "No!", "Why?", "It stops", "", " \n", None, f"Turn {turn}. ", f"Turn {turn}.", f"{turn} ends"])
            messages.append((turn * rng.choice([1, 1, 2]), role, text))
        messages.sort(key=lambda m: (m[0], m[1] or " ", m[2] or " "))
        rows += [(conv, *m, 1) for m in messages]
        told, seen = [], set()
        for _, role, text in messages:
            role, text = role or " ", " " if text is None else text
            fault = ("blank" if not text.strip() else "duplicate" if (role, text) in seen
                     else "truncated" if text.strip()[-1] not in ".!?" else None)
            seen.add((role, text))
            told.append((role, text, fault))
        turns = [m[0] for m in messages]
        faults = [f for *_, f in told]
        pairs = sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(told, told[1:]))
        expected[conv] = (max(turns) - min(turns) + 1 - len(set(turns)), faults.count("blank"), faults.count("duplicate"),
                          faults.count("truncated"), pairs, *least_edits([(r, f) for r, _, f in told]))
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit int")
    got = repair(table).collect()
    assert {r.conv_id: tuple(r)[1:8] for r in got} == expected
    for r in got:
        roles = "".join(m.role[0] for m in r.repaired)
        assert roles.removeprefix("s") == "ua" * (len(roles) // 2) and roles != "s"
    assert repair(table.limit(0)).count() == 0


def test_turns_without_numbers_and_long_conversations(spark):
    # Made-up chat turns.
    rows = [(None, None, "user", "Hi."), (None, None, "assistant", "Hello."), (None, None, "assistant", "Hello.")]
    (r,) = repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert (r.conv_id, r.gaps, r.duplicate) == (None, 0, 1)
    cost, edits = cheapest_edits(bytes([1, 2] * 10_000 + [1, 12]))
    assert (cost, edits.count("D")) == (2, 1)
    assert len(apply_edits([("user", "a"), ("assistant", "b")] * 10_000 + [("user", "c")], edits)) == 20_000


def test_quality_of_held_out_texts(spark):
    rng = random.Random(4)

    def text(good):
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(rng.randint(20, 90))]
        kind = rng.randrange(3)
        return " ".join(words if good else [w + "###" for w in words] if kind == 0 else [w.upper() + "!!" for w in words]
                        if kind == 1 else [w for w in words for _ in range(4)])

    rows = [(i, text(i % 4 > 0), int(i % 4 > 0)) for i in range(900)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(9001, None, "x"), (9002, "", "x"), (None, "a b", "x")],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(9001, None), (None, 1)], "doc_id long, quality int")
    model = quality.train(quality.labelled_documents(docs, labels))
    scored = quality.score(docs, model).withColumn("held_out", quality.held_out(F.col("doc_id"))).collect()
    held = [r for r in scored if r.held_out and r.doc_id < 9000]
    assert len(scored) == len(rows) + 3 and len(held) > 150
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in scored)
    assert sum(r.predicted == rows[r.doc_id][2] for r in held) > 0.98 * len(held)
    none = quality.train(quality.labelled_documents(docs, labels.limit(0)))
    assert quality.score(docs.limit(0), none).count() == 0 and len({r.score for r in quality.score(docs, none).collect()}) == 1


def test_hinge_loss_reaches_its_optimum():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(60, 4))
    signs = np.where(x @ [1, -2, 0.5, 0] + 0.4 * rng.normal(size=60) > 0, 1, -1)
    weights = quality.fit_hinge([np.arange(4)] * 60, list(x), signs, 4, passes=3000)

    def loss(w):
        return w @ w / 2 + np.maximum(0, 1 - signs * (x @ w)).sum()

    assert all(loss(weights) <= loss(weights + step) + 1e-2 for step in 0.05 * rng.normal(size=(300, 4)))
