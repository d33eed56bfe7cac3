"""Column expressions for mixed-style, year-first text dates.

Twelve styles are recognised: ``yyyy-MM``, ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm``,
``yyyy-MM-dd HH:mm:ss``, the same four with ``/`` and the four 年月日 forms.  A
value has a style when the whole untrimmed string matches it with a four-digit year
and one- or two-digit other fields, and the fields form a real calendar time.

Everything here is a native Catalyst expression (regex, ``try_make_timestamp_ntz``,
``date_format``), so parsing stays inside whole-stage code generation; no Python
runs per row.  Timestamps are wall-clock ``TIMESTAMP_NTZ``: no session time zone is
involved anywhere.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The twelve recognised styles, named by their pattern (also valid Spark datetime patterns).
DASH_STYLES = ["yyyy-MM", "yyyy-MM-dd", "yyyy-MM-dd HH:mm", "yyyy-MM-dd HH:mm:ss"]
SLASH_STYLES = ["yyyy/MM", "yyyy/MM/dd", "yyyy/MM/dd HH:mm", "yyyy/MM/dd HH:mm:ss"]
HAN_STYLES = ["yyyy年MM月", "yyyy年MM月dd日", "yyyy年MM月dd日 HH:mm", "yyyy年MM月dd日 HH:mm:ss"]
STYLES = DASH_STYLES + SLASH_STYLES + HAN_STYLES

# Weekday names, Monday first.
WEEKDAY_EN = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
WEEKDAY_SHORT = ["Mon.", "Tues.", "Wed.", "Thur.", "Fri.", "Sat.", "Sun."]
WEEKDAY_CN = ["星期一", "星期二", "星期三", "星期四", "星期五", "星期六", "星期日"]

_TIME = r"(?: \d{1,2}:\d{1,2}(?::\d{1,2})?)?"
# Whole-value shape of any style.  \z (not $) so a trailing line break does not match.
SHAPE = (r"^\d{4}(?:-\d{1,2}(?:-\d{1,2}" + _TIME + r")?"
         r"|/\d{1,2}(?:/\d{1,2}" + _TIME + r")?"
         r"|年\d{1,2}月(?:\d{1,2}日" + _TIME + r")?)\z")


def _part(parts: Column, i: int) -> Column:
    return F.try_element_at(parts, F.lit(i)).cast("int")


def date_style(raw: Column) -> Column:
    """The style name of a value whose shape matches, else NULL (calendar not checked)."""
    n = F.size(F.regexp_extract_all(raw, F.lit(r"\d+"), 0))
    sep = F.substring(raw, 5, 1)
    family = (F.when(sep == "-", F.array(*[F.lit(s) for s in DASH_STYLES]))
              .when(sep == "/", F.array(*[F.lit(s) for s in SLASH_STYLES]))
              .otherwise(F.array(*[F.lit(s) for s in HAN_STYLES])))
    # Digit groups per style: 2 (month), 3 (day), 5 (minute), 6 (second).
    position = F.when(n <= 3, n - 1).otherwise(n - 2)
    return F.when(raw.rlike(SHAPE), F.try_element_at(family, position))


def parse_parts(raw: Column) -> Column:
    """Timestamp of a matching value, NULL when the shape or the calendar is wrong."""
    parts = F.regexp_extract_all(raw, F.lit(r"\d+"), 0)
    y, mo = _part(parts, 1), _part(parts, 2)
    d = F.coalesce(_part(parts, 3), F.lit(1))
    h = F.coalesce(_part(parts, 4), F.lit(0))
    mi = F.coalesce(_part(parts, 5), F.lit(0))
    s = F.coalesce(_part(parts, 6), F.lit(0))
    # make_timestamp reads second 60 as the next minute; a real time stops at 59.
    ok = raw.rlike(SHAPE) & (mi <= 59) & (s <= 59)
    return F.when(ok, F.try_make_timestamp_ntz(y, mo, d, h, mi, s))


def parse_date_text(raw: Column, pattern: str | None = None) -> Column:
    """Parse a mixed-style text date; with ``pattern`` only that style is accepted."""
    parsed = parse_parts(raw)
    if pattern is None:
        return parsed
    if pattern not in STYLES:
        raise ValueError(f"unknown date style {pattern!r}; expected one of {STYLES}")
    return F.when(date_style(raw) == F.lit(pattern), parsed)


def format_in_style(ts: Column, style: Column | str) -> Column:
    """Write ``ts`` in a style with zero-padded fields.

    The text is put together from the fields of the wall-clock time, so the session's
    time zone plays no part.  A per-row style column becomes a CASE over the styles.
    """
    fields = {"yyyy": ("%04d", F.year(ts)), "MM": ("%02d", F.month(ts)), "dd": ("%02d", F.dayofmonth(ts)),
              "HH": ("%02d", F.hour(ts)), "mm": ("%02d", F.minute(ts)), "ss": ("%02d", F.second(ts))}

    def written(name: str) -> Column:
        used = re.findall("yyyy|MM|dd|HH|mm|ss", name)
        pattern = re.sub("yyyy|MM|dd|HH|mm|ss", lambda m: fields[m[0]][0], name)
        return F.when(ts.isNotNull(), F.format_string(pattern, *[fields[f][1] for f in used]))

    if isinstance(style, str):
        if style not in STYLES:
            raise ValueError(f"unknown date style {style!r}")
        return written(style)
    out = None
    for s in STYLES:
        out = F.when(style == s, written(s)) if out is None else out.when(style == s, written(s))
    return out


def weekday_number(ts: Column) -> Column:
    """1 for Monday through 7 for Sunday."""
    return (F.weekday(ts) + 1).cast("int")


def weekday_name(ts: Column, names: list[str]) -> Column:
    """The name of the weekday, NULL for a NULL timestamp (a CASE over the seven
    numbers rather than an array lookup, whose rewrite mishandles a NULL index)."""
    number = weekday_number(ts)
    out = None
    for i, name in enumerate(names, start=1):
        out = F.when(number == i, F.lit(name)) if out is None else out.when(number == i, F.lit(name))
    return out


def age_label(days: Column) -> Column:
    """Years-months-days label of a day count: y = days div 365,
    m = (days mod 365) div 30, d = (days mod 365) mod 31; '岁' and '个月' parts
    appear only when non-zero, the '天' part always.  400 days gives '1岁1个月4天'.
    """
    y = F.floor(days / 365).cast("int")
    rem = days % 365
    m = F.floor(rem / 30).cast("int")
    d = (rem % 31).cast("int")
    return F.concat(
        F.when(y > 0, F.concat(y.cast("string"), F.lit("岁"))).otherwise(F.lit("")),
        F.when(m > 0, F.concat(m.cast("string"), F.lit("个月"))).otherwise(F.lit("")),
        d.cast("string"), F.lit("天"))
