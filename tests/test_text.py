"""Text jobs against an independent pure-Python cleaner and segmenter."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from tableworks.plans import text as jobs
from tests.helpers import assert_same_rows

DELETE = set(" \t\n\r_`~!@#$%^&*()+=|{}':;,[].·<>/?！￥…（）—【】‘’“”；：。，、？")


def py_clean(s):
    if s is None:
        return None
    s = "".join(ch for ch in s if ch not in DELETE)
    s = re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", s)
    s = re.sub(r"[\x00-\x20]+\Z", "", s)
    return "".join(ch for ch in s if ord(ch) <= 0xFFFF)


def py_segment(text, words, total):
    """Forward DP keeping, per prefix end, the best (score, -pieces, lengths) path."""
    out = []
    for m in re.finditer(r"[一-鿿]+|[A-Za-z0-9]+|.", text, re.S):
        run = m.group(0)
        if not re.fullmatch(r"[一-鿿]{2,}", run):
            out.append(run)
            continue
        n = len(run)
        best = [None] * (n + 1)
        best[0] = (0.0, 0, ())
        for end in range(1, n + 1):
            for ln in range(1, min(4, end) + 1):
                piece = run[end - ln:end]
                if piece in words:
                    lp = math.log(words[piece] / total)
                elif ln == 1:
                    lp = math.log(1 / total)
                else:
                    continue
                prev = best[end - ln]
                cand = (prev[0] + lp, prev[1] + 1, prev[2] + (ln,))
                cur = best[end]
                if cur is None:
                    best[end] = cand
                    continue
                tol = 1e-9 * max(1.0, abs(cand[0]), abs(cur[0]))
                if cand[0] > cur[0] + tol or (abs(cand[0] - cur[0]) <= tol and (
                        cand[1] < cur[1] or (cand[1] == cur[1] and cand[2] > cur[2]))):
                    best[end] = cand
        i = 0
        for ln in best[n][2]:
            out.append(run[i:i + ln])
            i += ln
    return out


@pytest.fixture(scope="module")
def corpus(sf01):
    posts = pq.read_table(os.path.join(sf01, "comment_posts.parquet")).to_pylist()
    entries = pq.read_table(os.path.join(sf01, "term_dict.parquet")).to_pylist()
    words = {e["word"]: e["freq"] for e in entries if e["freq"] is not None and e["freq"] > 0}
    tags = {e["word"]: e["tag"] for e in entries if e["freq"] is not None and e["freq"] > 0}
    return posts, words, tags, float(sum(words.values()))


def test_clean_matches_python(spark, sf01, corpus):
    posts = corpus[0]
    expected = Counter((p["comment_id"], py_clean(p["content"])) for p in posts)
    assert_same_rows(jobs.comment_clean_job(spark, sf01), expected)


def test_segment_matches_python(spark, sf01, corpus):
    posts, words, tags, total = corpus
    expected = Counter()
    for p in posts:
        text = py_clean(p["content"])
        if not text:
            continue
        for pos, tok in enumerate(py_segment(text, words, total)):
            key = tok.lower() if re.fullmatch(r"[A-Za-z0-9]+", tok) else tok
            expected[(p["comment_id"], pos, tok, tags.get(key))] += 1
    assert_same_rows(jobs.comment_segment_job(spark, sf01), expected)


def test_tokens_tile_cleaned_text(spark, sf01):
    offs = jobs.comment_token_offsets_job(spark, sf01).collect()
    by_id = {}
    for r in offs:
        by_id.setdefault(r.comment_id, []).append((r.start, r.end))
    for spans in by_id.values():
        spans.sort()
        assert spans[0][0] == 0
        assert all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
