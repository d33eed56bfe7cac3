"""Property checks on generated, made-up inputs, each batch evaluated in one job."""

from __future__ import annotations

import datetime as dt

from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tableworks.functions.dates import parse_date_text
from tableworks.sources.catalog import EXTRACT_COLUMNS
from tableworks.sources.landing import landing_lines, parse_landing_lines
from tests.independent_dates import parse

TEXT = st.text(alphabet=st.sampled_from(list("ab,'\\ 1年-/:\t") + ["é", "中"]), max_size=12)
ROW = st.tuples(st.text(alphabet="ABC123", min_size=1, max_size=6), TEXT, TEXT,
                st.one_of(st.none(), st.integers(-2**31, 2**31 - 1)),
                st.one_of(st.none(), st.datetimes(dt.datetime(1990, 1, 1), dt.datetime(2030, 1, 1))))


@settings(max_examples=15, deadline=None, phases=[Phase.explicit, Phase.generate])
@given(st.lists(ROW, min_size=1, max_size=40))
def test_landing_lines_round_trip(spark, rows):
    """Writing rows as landing lines and parsing them back gives the rows, with
    empty strings read as NULL and times at whole seconds."""
    data = []
    for key, a, b, n, t in rows:
        t = t.replace(microsecond=0) if t else None
        vals = {c: None for c in EXTRACT_COLUMNS}
        vals.update(sale_id=key, sale_year=a, brand=b, quantity=n, amount=n, ts=t, created_at=t)
        data.append(tuple(vals[c] for c in EXTRACT_COLUMNS))
    schema = ", ".join(f"{c} {'int' if c in ('quantity', 'amount') else 'timestamp_ntz' if c in ('ts', 'created_at') else 'string'}"
                       for c in EXTRACT_COLUMNS)
    df = spark.createDataFrame(data, schema)
    lines = landing_lines(df).withColumn("file_name", F.lit("f")).withColumn("line_no", F.lit(1))
    parsed = parse_landing_lines(lines).collect()
    assert all(r.reason is None for r in parsed)
    got = sorted((tuple(r[c] for c in EXTRACT_COLUMNS) for r in parsed), key=repr)
    want = sorted((tuple(None if v == "" else v for v in row) for row in data), key=repr)
    assert got == want


DATE_TEXT = st.builds(
    lambda y, sep, m, d, h, mi, s, shape, tail: (
        f"{y}{sep}{m}" if shape == 0 else
        f"{y}{sep}{m}{sep if sep != '年' else '月'}{d}{'' if sep != '年' else '日'}"
        + ("" if shape == 1 else f" {h}:{mi}" + ("" if shape == 2 else f":{s}"))) + ("月" if sep == "年" and shape == 0 else "") + tail,
    st.sampled_from(["2019", "1999", "0200", "19", "20190"]), st.sampled_from(["-", "/", "年"]),
    st.sampled_from(["1", "02", "12", "13", "00", "004"]), st.sampled_from(["1", "29", "30", "31", "07"]),
    st.sampled_from(["0", "09", "23", "24"]), st.sampled_from(["0", "59", "60", "5"]),
    st.sampled_from(["0", "59", "60", "7"]), st.integers(0, 3), st.sampled_from(["", "", " x", "\n"]))


@settings(max_examples=10, deadline=None, phases=[Phase.explicit, Phase.generate])
@given(st.lists(DATE_TEXT, min_size=1, max_size=60))
def test_date_parse_agrees_with_independent_parser(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.p for r in df.select(parse_date_text(F.col("t")).alias("p")).collect()]
    assert got == [parse(t)[0] for t in texts]
