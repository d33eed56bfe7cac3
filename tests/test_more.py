"""Token filters, term counts, stream jobs, publishing and customer-day item sets
against plain-Python versions of the same rules."""

from __future__ import annotations

import json
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tableworks.plans import mining, streams, text
from tableworks.plans.sales import CURRENT_SALES_SQL
from tests.helpers import assert_same_rows, duck_rows, rows_of
from tests.independent_dates import parse
from tests.test_people_mining_ml import apriori
from tests.test_text import py_clean, py_segment


@pytest.fixture(scope="module")
def corpus(sf01):
    posts = pq.read_table(os.path.join(sf01, "comment_posts.parquet")).to_pylist()
    entries = pq.read_table(os.path.join(sf01, "term_dict.parquet")).to_pylist()
    words = {e["word"]: e["freq"] for e in entries if e["freq"] is not None and e["freq"] > 0}
    tags = {e["word"]: e["tag"] for e in entries if e["freq"] is not None and e["freq"] > 0}
    stops = {r["word"].strip(" ") for r in pq.read_table(os.path.join(sf01, "stop_terms.parquet")).to_pylist()}
    return posts, words, tags, float(sum(words.values())), stops


def _kept(tok, tag, stops, min_len=1):
    if tok in stops or tag in ("w", "m") or "\t" in tok or len(tok) < min_len:
        return False
    if re.fullmatch(r"[A-Za-z]+", tok) or re.fullmatch(r"[0-9]+", tok):
        return False
    if re.fullmatch(r"[^A-Za-z0-9一-龥]+", tok, re.S):
        return False
    return True


def test_token_filter_and_counts(spark, sf01, corpus):
    posts, words, tags, total, stops = corpus
    kept = Counter()
    counts = Counter()
    for p in posts:
        if not p["content"]:
            continue
        for pos, tok in enumerate(py_segment(p["content"], words, total)):
            key = tok.lower() if re.fullmatch(r"[A-Za-z0-9]+", tok) else tok
            if _kept(tok, tags.get(key), stops):
                kept[(p["comment_id"], pos, tok)] += 1
                counts[tok] += 1
    assert_same_rows(text.comment_token_filter_job(spark, sf01), kept)
    assert_same_rows(text.comment_term_counts_filtered_job(spark, sf01), Counter(counts.items()))


def test_term_frequency_and_top_terms(spark, sf01, corpus):
    posts, words, tags, total, _ = corpus
    counts = Counter()
    per_product = defaultdict(Counter)
    for p in posts:
        t = py_clean(p["content"])
        if not t:
            continue
        for tok in py_segment(t, words, total):
            if len(tok) >= 2:
                counts[tok] += 1
                per_product[p["product_code"]][tok] += 1
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    assert_same_rows(text.comment_term_frequency_job(spark, sf01),
                     Counter((t, n, i + 1) for i, (t, n) in enumerate(ranked)))
    top = Counter()
    for prod, c in per_product.items():
        for i, (t, n) in enumerate(sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:5]):
            top[(prod, i + 1, t, n)] += 1
    assert_same_rows(text.product_top_terms_job(spark, sf01), top)


def test_stream_word_count(spark, sf01, scratch):
    posts = pq.read_table(os.path.join(sf01, "comment_posts.parquet")).to_pylist()
    exp = Counter()
    for p in posts:
        if p["posted_at"] is None or p["content"] is None:
            continue
        start = p["posted_at"].replace(minute=0, second=0, microsecond=0)
        pieces = p["content"].split(" ")
        while pieces and pieces[-1] == "":
            pieces.pop()
        for w in pieces:
            exp[(start, w)] += 1
    got = streams.stream_word_count_job(spark, sf01, root=os.path.join(scratch, "wc"))
    assert_same_rows(got, Counter((k[0], k[1], n) for k, n in exp.items()))


def test_stream_upsert_matches_current_sales(spark, sf01, scratch):
    sql = f"SELECT * FROM ({CURRENT_SALES_SQL.replace('FROM erp_saleinfo', 'FROM erp_saleinfo WHERE sale_year IS NOT NULL')})"
    got = streams.sales_stream_upsert_job(spark, sf01, root=os.path.join(scratch, "su"))
    assert_same_rows(got, duck_rows(sf01, sql, ["erp_saleinfo"]))


def test_publish_round_trip(spark, sf01, scratch):
    msgs = streams.sales_message_publish_job(spark, sf01, topic_path=os.path.join(scratch, "topic")).collect()
    rows = pq.read_table(os.path.join(sf01, "erp_saleinfo.parquet")).to_pylist()
    exp = Counter()
    for r in rows:
        fields = {k: (v.strftime("%Y-%m-%d %H:%M:%S") if hasattr(v, "strftime") else v)
                  for k, v in r.items() if v is not None}
        exp[(r["sale_id"], json.dumps(fields, sort_keys=True, ensure_ascii=False))] += 1
    got = Counter((m.msg_key, json.dumps(json.loads(m.msg_value), sort_keys=True, ensure_ascii=False)) for m in msgs)
    assert got == exp


def test_customer_day_itemsets(spark, sf01):
    cur = duck_rows(sf01, f"SELECT customer_code, sale_date, product_code FROM ({CURRENT_SALES_SQL})",
                    ["erp_saleinfo"])
    baskets = defaultdict(set)
    for (cust, sale_date, prod), _ in cur.items():
        ts, _style = parse(sale_date)
        if cust is None or ts is None:
            continue
        baskets[(cust, ts.date())]
        if prod is not None:
            baskets[(cust, ts.date())].add(prod)
    bs = [frozenset(b) for b in baskets.values()]
    for support in (0.01, 0.002):
        sets, _ = apriori(bs, support * len(bs), 2)
        assert_same_rows(mining.sales_product_itemsets_job(spark, sf01, min_support=support),
                         Counter((tuple(sorted(s)), c) for s, c in sets.items()))


def test_reject_summaries(spark, sf01):
    from tableworks.plans import reports
    from tests.test_loading import py_parse
    from tests.test_orders import _decode

    rows = pq.read_table(os.path.join(sf01, "order_messages.parquet")).to_pylist()
    seen, per_day = set(), Counter()
    for r in rows:
        key = (r["topic"], r["msg_partition"], r["msg_offset"])
        if key in seen:
            continue
        seen.add(key)
        if _decode(r["msg_value"]) is None:
            per_day[r["msg_time"].date()] += 1
    got = Counter()
    for r in reports.order_reject_summary_job(spark, sf01).collect():
        got[r.msg_day] += r.n
    assert got == per_day
    lines = pq.read_table(os.path.join(sf01, "landed_lines.parquet")).to_pylist()
    bad = Counter(r["file_name"] for r in lines if py_parse(r["line"]) is None)
    got_l = Counter()
    for r in reports.landing_reject_summary_job(spark, sf01).collect():
        got_l[r.file_name] += r.n
    assert got_l == bad


def test_matrix_rearrangements(spark):
    from tableworks.operators import matrices as mx
    # 2 x 3 matrix [[1, 3, 5], [2, 4, 6]] stored as cells.
    cells = spark.createDataFrame([(i, j, float(j * 2 + i + 1)) for i in range(2) for j in range(3)],
                                  "i bigint, j bigint, v double")
    flat = {r.k: r.v for r in mx.flatten(cells, 2).collect()}
    assert [flat[k] for k in range(6)] == [1.0, 2.0, 3.0, 4.0, 5.0, 6.0]
    re3 = {(r.i, r.j): r.v for r in mx.reshape(cells, 2, 3).collect()}
    assert re3 == {(0, 0): 1.0, (1, 0): 2.0, (2, 0): 3.0, (0, 1): 4.0, (1, 1): 5.0, (2, 1): 6.0}
    assert [r.v for r in mx.pick(cells, i=1, j=2).collect()] == [6.0]
    assert sorted(r.v for r in mx.pick(cells, j=0).collect()) == [1.0, 2.0]


def test_stream_results_do_not_depend_on_batching(spark, sf01, scratch):
    """Files that arrive one by one, with a stop between runs, give the same keyed table and metrics
    as one run over the whole table, also when the changes are folded and a fold breaks off."""
    from tableworks.streaming import sales as sales_stream
    from tableworks.streaming.source import read_file_stream

    src = spark.read.parquet(os.path.join(sf01, "erp_saleinfo.parquet"))
    folder, root = os.path.join(scratch, "records"), os.path.join(scratch, "metrics")
    sinks = sales_stream.KeyedStreamSinks(os.path.join(scratch, "keyed"))
    for n, part in enumerate(src.randomSplit([1.0] * 4, seed=3)):
        part.coalesce(1).write.mode("append").parquet(folder)
        sales_stream.run_sales_upsert_stream(read_file_stream(spark, folder, src.schema), sinks).awaitTermination()
        for query in sales_stream.run_sales_metrics_stream(read_file_stream(spark, folder, src.schema), root):
            query.awaitTermination()
        if n in (1, 2):
            sales_stream.compact_changes(spark, sinks, src.schema, upto=n)
            sales_stream.compact_changes(spark, sinks, src.schema, upto=n)
    os.makedirs(os.path.join(sinks.base, "upto=3"))
    once = streams.sales_stream_upsert_job(spark, sf01, root=os.path.join(scratch, "once"))
    assert_same_rows(sales_stream.current_keyed_table(spark, sinks, src.schema), rows_of(once))
    assert_same_rows(sales_stream.current_metrics(spark, root),
                     duck_rows(sf01, streams.STREAM_METRICS_SQL, ["erp_saleinfo"]))
    assert spark.read.parquet(f"{root}/rejects").count() == src.where("sale_year IS NULL").count()


def test_stream_metrics_follow_corrections(spark, scratch):
    """After each micro-batch a sale counts once, with its newest version, and no state is kept per sale in memory."""
    from tableworks.sources.catalog import SALES_COLUMNS
    from tableworks.streaming import sales as sales_stream
    from tableworks.streaming.source import read_file_stream

    kinds = {"quantity": "int", "amount": "int", "dr": "int", "ts": "timestamp_ntz", "created_at": "timestamp_ntz"}
    schema = ", ".join(f"{c} {kinds.get(c, 'string')}" for c in SALES_COLUMNS)
    folder, root = os.path.join(scratch, "records"), os.path.join(scratch, "metrics")
    # Made-up sales: (sale_id, sale_year, product_code, quantity, day of ts).
    steps = [
        ([("a", "2017", "p", 1, 2), ("b", "2017", "p", 2, 2), ("b", "2017", "p", 9, 1)], {("2017", "p"): 3}),
        ([("a", "2017", "q", 5, 3), ("b", "2017", "q", 7, 1)], {("2017", "p"): 2, ("2017", "q"): 5}),
        ([("a", "2016", "q", 5, 4), ("b", None, "q", 8, 9), ("c", "2018", "p", None, 1)], {("2017", "p"): 2, ("2018", "p"): None}),
        ([("b", "2018", "p", 4, 5)], {("2018", "p"): 4}),
    ]
    for records, expected in steps:
        rows = [(i, y, p, q, f"2020-01-0{day} 00:00:00") for i, y, p, q, day in records]
        given = spark.createDataFrame(rows, "sale_id string, sale_year string, product_code string, quantity int, ts string")
        columns = [f"CAST({c if c in given.columns else 'NULL'} AS {kinds.get(c, 'string')}) AS {c}" for c in SALES_COLUMNS]
        given.selectExpr(*columns).coalesce(1).write.mode("append").parquet(folder)
        metrics, rejects = sales_stream.run_sales_metrics_stream(read_file_stream(spark, folder, schema), root)
        metrics.awaitTermination()
        rejects.awaitTermination()
        assert metrics.exception() is None and not any(p["stateOperators"] for p in metrics.recentProgress)
        found = {(r.sale_year, r.product_code): r.total_num for r in sales_stream.current_metrics(spark, root).collect()}
        assert found == expected


def test_sales_late_rows(spark, sf01):
    from tableworks.plans import reports

    cur = duck_rows(sf01, f"SELECT institution_code, sale_date, created_at FROM ({CURRENT_SALES_SQL})",
                    ["erp_saleinfo"])
    per = defaultdict(list)
    for (inst, sale_date, created), n in cur.items():
        ts, _ = parse(sale_date)
        if ts is None or created is None:
            continue
        lag = (created.date() - ts.date()).days
        if lag > 30:
            per[inst].extend([lag] * n)
    exp = Counter((k, len(v), max(v)) for k, v in per.items())
    assert_same_rows(reports.sales_late_rows_job(spark, sf01), exp)
    assert sum(v[0] for v in [(len(v),) for v in per.values()]) > 0
