"""Landing, loading and keyed-table jobs against plain-Python rules and DuckDB statements."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tableworks.operators.keyed import upsert_rows
from tableworks.plans import loading as jobs
from tableworks.plans.sales import CURRENT_SALES_SQL
from tableworks.sources.catalog import EXTRACT_COLUMNS
from tableworks.sources.landing import bulk_load, landing_lines, parse_landing_lines
from tests.helpers import assert_same_rows, duck_rows, rows_of

FIELD = re.compile(r"'(?:[^'\\]|\\.)*'|[^,']")


def py_fields(line):
    """Split on commas outside quotes; None when a quote is left open."""
    fields, cur, i = [], "", 0
    while i <= len(line):
        if i == len(line) or line[i] == ",":
            fields.append(cur)
            cur = ""
            i += 1
            if i > len(line):
                break
            continue
        m = FIELD.match(line, i)
        if not m:
            return None
        cur += m.group(0)
        i = m.end()
    return fields


def py_content(f):
    if re.fullmatch(r"'(?:[^'\\]|\\.)*'", f, re.S):
        f = re.sub(r"\\(.)", r"\1", f[1:-1], flags=re.S)
    return f or None


def py_parse(line):
    if line.strip() == "":
        return None
    fields = py_fields(line)
    if fields is None or len(fields) != 15:
        return None
    vals = [py_content(f) for f in fields]
    row = dict(zip(EXTRACT_COLUMNS, vals))
    if row["sale_id"] is None:
        return None
    for c in ("quantity", "amount"):
        v = row[c]
        if v is not None:
            if not re.fullmatch(r"-?[0-9]+", v) or not -2**31 <= int(v) < 2**31:
                return None
            row[c] = int(v)
    for c in ("ts", "created_at"):
        v = row[c]
        if v is not None:
            if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", v):
                return None
            try:
                row[c] = dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
            except ValueError:
                return None
    return row


def py_bulk_load(path):
    best = {}
    for r in pq.read_table(path).to_pylist():
        row = py_parse(r["line"])
        if row is None:
            continue
        key = ((row["ts"] is not None, row["ts"] or dt.datetime.min), r["file_name"], r["line_no"])
        cur = best.get(row["sale_id"])
        if cur is None or key > cur[0]:
            best[row["sale_id"]] = (key, row)
    return Counter(tuple(v[1][c] for c in EXTRACT_COLUMNS) for v in best.values())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bulk_load_matches_python(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    table, rejects = bulk_load(spark.read.parquet(os.path.join(d, "landed_lines.parquet")))
    assert_same_rows(table, py_bulk_load(os.path.join(d, "landed_lines.parquet")))
    n_lines = pq.read_metadata(os.path.join(d, "landed_lines.parquet")).num_rows
    assert table.count() <= n_lines - rejects.count()


def test_landing_round_trip(spark, sf01):
    """Writing rows as landing lines and loading them back returns every row,
    with empty strings read as NULL."""
    src = spark.read.parquet(os.path.join(sf01, "erp_saleinfo.parquet")).select(*EXTRACT_COLUMNS)
    lines = landing_lines(src).withColumn("file_name", F.lit("f")).withColumn("line_no", F.lit(1))
    parsed = parse_landing_lines(lines)
    assert parsed.where("reason is not null").count() == 0
    expected = Counter(tuple(None if v == "" else v for v in r) for r in rows_of(src).elements())
    assert_same_rows(parsed.select(*EXTRACT_COLUMNS), expected)


def test_quoting_cases(spark):
    # Made-up values with a comma, a quote, a backslash and a NULL.
    df = spark.createDataFrame([("a,b", "O'Neil", "c\\d", None)], "a string, b string, c string, d string")
    from tableworks.sources.landing import _quote
    line = df.select(F.concat_ws(",", *[_quote(F.col(c)) for c in df.columns]).alias("l")).first().l
    assert line == "'a,b','O\\'Neil','c\\\\d',''"
    assert [py_content(f) for f in py_fields(line)] == ["a,b", "O'Neil", "c\\d", None]


def test_keyed_upsert_matches_sql_and_is_idempotent(spark, sf01, scratch):
    merged = jobs.sales_keyed_upsert_job(spark, sf01, table_root=os.path.join(scratch, "t"))
    target = bulk_load(spark.read.parquet(os.path.join(sf01, "landed_lines.parquet")))[0]
    cur = duck_rows(sf01, f"SELECT {', '.join(EXTRACT_COLUMNS)} FROM ({CURRENT_SALES_SQL})", ["erp_saleinfo"])
    changed_keys = {r[0] for r in cur}
    expected = Counter({r: n for r, n in rows_of(target).items() if r[0] not in changed_keys}) + cur
    assert_same_rows(merged, expected)
    changes = spark.createDataFrame(list(cur.elements()), merged.schema)
    assert_same_rows(upsert_rows(merged, changes, ["sale_id"]), expected)


def test_insert_rejects_account_for_batch(spark, sf01, scratch):
    from tableworks.operators.keyed import insert_rows
    target = bulk_load(spark.read.parquet(os.path.join(sf01, "landed_lines.parquet")))[0]
    batch = spark.read.parquet(os.path.join(sf01, "erp_saleinfo.parquet")).select(*EXTRACT_COLUMNS)
    table, rejects = insert_rows(target, batch, ["sale_id"])
    accepted = table.count() - target.count()
    assert accepted + rejects.count() == batch.count()
    counts = Counter(r.reason for r in rejects.collect())
    assert set(counts) <= {"duplicate_in_batch", "key_exists", "null_key"}
    dup_keys = batch.groupBy("sale_id").count().where("count > 1").count()
    assert dup_keys == 0 or counts["duplicate_in_batch"] > 0


def test_update_delete_semi_join_match_sql(spark, sf01):
    target_sql = f"SELECT sale_id, product_code, quantity, amount, ts FROM ({CURRENT_SALES_SQL})"
    loaded = rows_of(jobs.loaded_table(spark, sf01).select("sale_id", "quantity", "amount"))
    changes = {r[0]: (r[1], r[2]) for r in loaded}
    cur = duck_rows(sf01, target_sql, ["erp_saleinfo"])
    upd = Counter({(r[0], r[1]) + (changes[r[0]] if r[0] in changes else (r[2], r[3])) + (r[4],): n
                   for r, n in cur.items()})
    assert_same_rows(jobs.keyed_update_job(spark, sf01), upd)
    assert_same_rows(jobs.keyed_delete_job(spark, sf01), Counter({r: n for r, n in cur.items() if r[0] not in changes}))
    src = duck_rows(sf01, "SELECT sale_id, product_code, amount FROM erp_saleinfo", ["erp_saleinfo"])
    semi = Counter({r: n for r, n in src.items() if r[0] in changes})
    assert_same_rows(jobs.loaded_key_semi_join_job(spark, sf01), semi)
    bloom = rows_of(jobs.loaded_key_bloom_prefilter_job(spark, sf01))
    assert not semi - bloom, "a loaded key was filtered out"
    extra_keys = {r[0] for r in bloom - semi}
    others = {r[0] for r in src} - set(changes)
    assert len(extra_keys) <= 2 * 0.01 * len(others)
    for k in extra_keys:
        assert sum(n for r, n in bloom.items() if r[0] == k) == sum(n for r, n in src.items() if r[0] == k)


def test_archive_rerun_replaces_partition(spark, sf01, scratch):
    root = os.path.join(scratch, "archive")
    jobs.sales_landing_archive_job(spark, sf01, "2020-01-01", archive_root=root, landing_root=os.path.join(scratch, "l"))
    jobs.sales_landing_archive_job(spark, sf01, "2020-01-01", archive_root=root, landing_root=os.path.join(scratch, "l"))
    out = jobs.sales_landing_archive_job(spark, sf01, "2020-01-02", archive_root=root,
                                         landing_root=os.path.join(scratch, "l"))
    n = pq.read_metadata(os.path.join(sf01, "landed_lines.parquet")).num_rows
    assert out.count() == 2 * n
    assert out.select("run_date", "file_name", "line_no").distinct().count() == 2 * n


def test_archiving_empties_the_landing_area(spark, sf001, scratch):
    landing = os.path.join(scratch, "landing")
    for again in range(2):
        jobs.sales_landing_export_job(spark, sf001, landing)
        landed = set(os.listdir(landing))
        jobs.sales_landing_archive_job(spark, sf001, "2020-01-01", os.path.join(scratch, "archive"), landing)
        assert os.listdir(landing) == []
        assert set(os.listdir(f"{landing}-bak/2020-01-01{'-2' * again}")) == landed


def test_moving_landing_files(spark, scratch):
    # Made-up landing files, one of them moved by a run that broke off.
    files = {"data/part-00001": b"x\n", "data/empty": b"", "data-bak/2019-05-17/part-00000": b"", "data-bak/2019-05-16/part-00001": b"old"}
    for name, content in files.items():
        os.makedirs(os.path.dirname(os.path.join(scratch, name)), exist_ok=True)
        with open(os.path.join(scratch, name), "wb") as f:
            f.write(content)
    expected = {("data-bak/2019-05-17/part-00000", 0), ("data-bak/2019-05-17/part-00001", 2), ("data-bak/2019-05-17/empty", 0),
                ("data-bak/2019-05-16/part-00001", 3)}
    for _ in range(2):
        assert {tuple(r) for r in jobs.landing_files_move_job(spark, scratch).collect()} == expected


def test_export_keeps_line_breaks_within_a_field(spark, scratch):
    row = ["k"] + ["a\nb"] + [None] * 9 + [1, 2, None, None, 0]
    types = ["string"] * 11 + ["int", "int", "timestamp_ntz", "timestamp_ntz", "int"]
    schema = ", ".join(f"{c} {t}" for c, t in zip([*EXTRACT_COLUMNS, "dr"], types))
    spark.createDataFrame([row, row], schema).write.parquet(os.path.join(scratch, "erp_saleinfo.parquet"))
    lines = [r.line for r in jobs.sales_landing_export_job(spark, scratch).collect()]
    assert lines == ["'k','a\nb'" + ",''" * 9 + ",'1','2','',''"] * 2


def test_bucketed_write_keeps_current_rows(spark, sf01, scratch):
    first = jobs.keyed_bucketed_write_job(spark, sf01, path=os.path.join(scratch, "b")).count()
    again = jobs.keyed_bucketed_write_job(spark, sf01, path=os.path.join(scratch, "b"))
    assert_same_rows(again, duck_rows(sf01, CURRENT_SALES_SQL, ["erp_saleinfo"]))
    assert again.count() == first
    files = [f for f in os.listdir(os.path.join(scratch, "b")) if f.endswith(".parquet")]
    buckets = {re.search(r"_(\d{5})", f).group(1) for f in files}
    assert len(buckets) <= 16


def test_add_column_default(spark, sf01, scratch):
    out = jobs.keyed_add_column_job(spark, sf01, path=os.path.join(scratch, "a"))
    assert out.columns == ["sale_id", "product_code", "quantity", "amount", "added"]
    assert {r.added for r in out.select("added").distinct().collect()} == {12.345}


def test_upsert_with_null_key_values_is_idempotent(spark, scratch):
    from tableworks.sources.tables import upsert_keyed
    # Made-up metric rows, one group keyed by a NULL product.
    rows = spark.createDataFrame([("a", None, 1), ("a", "p", 2), ("b", "p", 3)], "org string, product string, n int")
    root = os.path.join(scratch, "keyed")
    upsert_keyed(rows, spark, root, ["org", "product"])
    again = upsert_keyed(rows, spark, root, ["org", "product"])
    assert Counter(tuple(r) for r in again.collect()) == Counter([("a", None, 1), ("a", "p", 2), ("b", "p", 3)])
    changed = spark.createDataFrame([("a", None, 9)], "org string, product string, n int")
    after = upsert_keyed(changed, spark, root, ["org", "product"])
    assert sorted((r.org, r.product or "", r.n) for r in after.collect()) == [("a", "", 9), ("a", "p", 2), ("b", "p", 3)]
