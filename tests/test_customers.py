"""Customer scores, similar products, comment search and user sessions against SQL and plain Python."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from tableworks.operators.mining import common_groups
from tableworks.plans import customers, streams, text
from tableworks.streaming import batches, sessions
from tableworks.streaming.source import read_file_stream
from tests.helpers import assert_same_rows, duck_rows, rows_of

JOBS = [
    (customers.customer_value_scores_job, customers.CUSTOMER_VALUE_SCORES_SQL, "erp_saleinfo"),
    (customers.similar_products_job, customers.SIMILAR_PRODUCTS_SQL, "erp_saleinfo"),
    (streams.user_sessions_job, streams.USER_SESSIONS_SQL, "events"),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,table", JOBS, ids=[c[0].__name__ for c in JOBS])
def test_jobs_match_sql(spark, data_root, folder, job, sql, table):
    d = os.path.join(data_root, folder)
    assert_same_rows(job(spark, d), duck_rows(d, sql, [table]))


def test_common_groups_of_hot_groups_repeats_and_nulls(spark):
    """Two groups hold every item and rows repeat.  A null group adds to an item's size but is common to no pair."""
    rows = [(g, f"p{i}") for g in ("all", "too") for i in range(40)] + [(f"g{i}", f"p{i * j % 40}") for i in range(30) for j in (1, 3, 3)]
    given = spark.createDataFrame([*rows, (None, "p1"), ("g1", None), (None, None), ("alone", "q")], "g string, item string")
    holders = defaultdict(set)
    for g, item in rows:
        holders[item].add(g)
    sizes = {item: len(groups) + (item == "p1") for item, groups in holders.items()}
    expected = Counter((a, b, len(holders[a] & holders[b]), sizes[a], sizes[b])
                       for a in holders for b in holders if a != b)
    assert_same_rows(common_groups(given, "g", "item"), expected)
    assert common_groups(given.limit(0), "g", "item").count() == 0


def _expected_search(postings, search_tokens, k):
    hits = defaultdict(Counter)
    for p in postings:
        if p.token in search_tokens:
            hits[p.comment_id][p.token] += 1
    best = sorted(hits, key=lambda c: (-len(hits[c]), -sum(hits[c].values()), c))[:k]
    return [(rank, c, len(hits[c]), sum(hits[c].values())) for rank, c in enumerate(best, 1)]


def test_search_finds_the_best_comments(spark, sf001, scratch):
    index = os.path.join(scratch, "index")
    got = text.comment_search_job(spark, sf001, ("一具", "我们 GPS", "我们 GPS", "", "!"), 7, index).collect()
    postings = text.comment_token_offsets_job(spark, sf001, "index").collect()
    words = text.dictionary(spark, sf001)
    for search, clean in [("一具", "一具"), ("我们 GPS", "我们GPS")]:
        cut = text.segment(spark.createDataFrame([(1, clean)], "id int, text string"), "id", "text", words)
        tokens = {t.token.lower() for t in cut.collect()}
        mine = sorted((r.rank, r.comment_id, r.n_tokens, r.n_hits) for r in got if r.search == search)
        assert mine == _expected_search(postings, tokens, 7)
    assert {r.search for r in got} <= {"一具", "我们 GPS"}
    # A later search uses the saved index; case and blanks do not matter.
    again = text.search_comments(spark, index, ["我 们gps"], words, 7).drop("search")
    assert rows_of(again) == Counter(tuple(r)[1:] for r in got if r.search == "我们 GPS")


def test_sessions_do_not_depend_on_arrival(spark, data_root, sf001, scratch, monkeypatch):
    """Events arrive out of order in seven files, one of them twice, with a restart after each."""
    monkeypatch.setattr(batches, "FOLD", 2)
    events = spark.read.parquet(os.path.join(sf001, "events.parquet"))
    folder, root = os.path.join(scratch, "events"), os.path.join(scratch, "stream")
    for n, part in enumerate(events.randomSplit([1.0] * 7, seed=3)):
        for _ in range(2 if n == 4 else 1):
            part.coalesce(1).write.mode("append").parquet(folder)
        sessions.run_session_stream(read_file_stream(spark, folder, events.schema), root).awaitTermination()
    assert os.path.isdir(os.path.join(root, "sessions", "folded=8"))
    assert_same_rows(sessions.current_sessions(spark, root), duck_rows(sf001, streams.USER_SESSIONS_SQL, ["events"]))


def test_folded_batches_hold_every_row_once(spark, scratch):
    for n in range(11):
        batches.write_folded(spark.createDataFrame([(n,)], "n bigint"), scratch, n, lambda rows: rows, 3)
        assert rows_of(batches.read_folded(spark, scratch, "n bigint", 3)) == Counter((i,) for i in range(n + 1))
    # A micro-batch that is replayed replaces what it wrote, and so does its fold.
    batches.write_folded(spark.createDataFrame([(80,)], "n bigint"), scratch, 8, lambda rows: rows, 3)
    assert rows_of(batches.read_folded(spark, scratch, "n bigint", 3)) == Counter((i,) for i in [*range(8), 80, 9, 10])
