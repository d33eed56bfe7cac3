"""Order-stream jobs against a plain-Python decoding of the same messages, plus a
restart-and-replay run over several files."""

from __future__ import annotations

import json
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tableworks.plans import streams as jobs
from tableworks.streaming import batches
from tableworks.streaming import orders as order_stream
from tableworks.streaming.source import read_file_stream
from tests.helpers import assert_same_rows

INT64_MIN, INT64_MAX = -(2 ** 63), 2 ** 63 - 1


def _decode(value):
    """Plain-Python decoding of one message value; None means reject."""
    if value is None or value.strip() == "":
        return None
    try:
        obj = json.loads(value, parse_float=lambda s: ("float", s), parse_int=lambda s: ("int", s))
    except ValueError:
        return None
    if not isinstance(obj, dict) or obj.get("id") is None or obj.get("price") is None:
        return None
    mid, price = obj["id"], obj["price"]
    if isinstance(mid, tuple) and mid[0] == "int":
        id_text = str(int(mid[1]))
    elif isinstance(mid, str):
        id_text = mid
    else:
        return None
    if isinstance(price, tuple) and price[0] == "int":
        p = int(price[1])
    elif isinstance(price, str) and price.lstrip("-").isdigit() and price.lstrip("-").isascii() \
            and price.count("-") <= 1 and (not price.startswith("-") or len(price) > 1) and "-" not in price[1:]:
        p = int(price)
    else:
        return None
    if not INT64_MIN <= p <= INT64_MAX:
        return None
    return id_text, p


def _python_orders(path):
    rows = pq.read_table(path).to_pylist()
    seen, out = set(), []
    for r in rows:
        key = (r["topic"], r["msg_partition"], r["msg_offset"])
        if key in seen:
            continue
        seen.add(key)
        dec = _decode(r["msg_value"])
        if dec:
            out.append((r["topic"], r["msg_partition"], r["msg_offset"], r["msg_time"], dec[0], dec[1]))
    return out


def test_decode_matches_python(spark, sf01, scratch):
    expected = Counter(_python_orders(os.path.join(sf01, "order_messages.parquet")))
    got = jobs.order_message_decode_job(spark, sf01, root=os.path.join(scratch, "svc"))
    assert_same_rows(got, expected)


def test_totals_match_python(spark, sf01, scratch):
    orders = _python_orders(os.path.join(sf01, "order_messages.parquet"))
    running, counts = defaultdict(int), defaultdict(int)
    windows = defaultdict(lambda: [0, 0])
    for _, _, _, t, i, p in orders:
        running[i] += p
        counts[i] += 1
        start = t.replace(microsecond=0, second=t.second - t.second % 5)
        windows[(start, i)][0] += 1
        windows[(start, i)][1] += p
    root = os.path.join(scratch, "svc")
    sinks = jobs.run_order_service_job(spark, sf01, root)
    assert_same_rows(order_stream.current_running_totals(spark, sinks).select("id", "amount"),
                     Counter((i, a) for i, a in running.items()))
    assert_same_rows(order_stream.current_batch_totals(spark, sinks).select("batch_start", "id", "n", "amount"),
                     Counter((k[0], k[1], v[0], v[1]) for k, v in windows.items()))
    assert_same_rows(order_stream.current_grand_total(spark, sinks),
                     Counter([(len(orders), sum(running.values()))]))
    latest = {}
    for (start, i), (_, amount) in windows.items():
        if i not in latest or start > latest[i][0]:
            latest[i] = (start, amount)
    assert_same_rows(order_stream.latest_totals(order_stream.current_batch_totals(spark, sinks)),
                     Counter((i, s, a) for i, (s, a) in latest.items()))


def test_restart_and_replay_give_same_totals(spark, sf01, scratch, monkeypatch):
    """Three topic files, each delivered in its own micro-batch, with a stop after
    the first file and the second file delivered twice (a duplicate delivery)."""
    monkeypatch.setattr(batches, "FOLD", 2)
    src = spark.read.parquet(os.path.join(sf01, "order_messages.parquet"))
    topic = os.path.join(scratch, "topic")
    parts = src.randomSplit([1.0, 1.0, 1.0], seed=7)
    root = os.path.join(scratch, "svc")
    sinks = order_stream.OrderSinks(root)
    for n, part in enumerate(parts):
        part.coalesce(1).write.mode("append").parquet(topic)
        if n == 1:
            part.coalesce(1).write.mode("append").parquet(topic)
        stream = read_file_stream(spark, topic, src.schema)
        q = order_stream.run_order_service(stream, sinks)
        q.awaitTermination()
    one_shot = jobs.order_running_totals_job(spark, sf01, root=os.path.join(scratch, "once"))
    assert_same_rows(order_stream.current_running_totals(spark, sinks).select("id", "amount"),
                     Counter(tuple(r) for r in one_shot.collect()))
    assert os.path.isdir(os.path.join(sinks.running, "folded=4"))
    once = order_stream.OrderSinks(os.path.join(scratch, "once"))
    for current in (order_stream.current_grand_total, order_stream.current_batch_totals):
        assert_same_rows(current(spark, sinks), Counter(tuple(r) for r in current(spark, once).collect()))


@pytest.mark.parametrize("value,ok", [
    ('{"id":2,"price":4259}', True), ('{"id":"7","price":"-12"}', True), ('{"id":3.5,"price":1}', False),
    ('{"id":1,"price":1.0}', False), ('{"msg":"x"}', False), ('{"id":1,"price":99999999999999999999}', False),
    ('{"id":null,"price":3}', False), ('{"id":1,"price":3', False), ("", False), (None, False),
    ('{"id":true,"price":2}', False), ('{"id":1,"price":"12a"}', False), ('{"id":1,"price":2,"x":0}', True),
])
def test_decode_cases(spark, value, ok):
    df = spark.createDataFrame([("t", 0, 1, None, value, None)],
                               "topic string, msg_partition int, msg_offset bigint, msg_key string, "
                               "msg_value string, msg_time timestamp_ntz")
    row = order_stream.decode_orders(df).collect()[0]
    assert (row["reason"] is None) == ok
    assert (_decode(value) is not None) == ok
