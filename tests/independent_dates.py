"""An independent Python reading of the twelve year-first date styles."""

from __future__ import annotations

import calendar
import datetime as dt
import re

PATTERN = re.compile(
    r"([0-9]{4})(?:([-/])([0-9]{1,2})(?:\2([0-9]{1,2})(?: ([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2}))?)?)?"
    r"|年([0-9]{1,2})月(?:([0-9]{1,2})日(?: ([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2}))?)?)?)")


def parse(text):
    """(timestamp, style) or (None, None)."""
    if text is None:
        return None, None
    m = PATTERN.fullmatch(text)
    if not m:
        return None, None
    g = m.groups()
    if g[1]:
        sep, parts = g[1], [g[0], g[2], g[3], g[4], g[5], g[6]]
    else:
        sep, parts = "年", [g[0], g[7], g[8], g[9], g[10], g[11]]
    n = sum(p is not None for p in parts)
    nums = [int(p) if p is not None else None for p in parts]
    y, mo = nums[0], nums[1]
    d = nums[2] if nums[2] is not None else 1
    h, mi, s = (nums[3] or 0), (nums[4] or 0), (nums[5] or 0)
    try:
        ts = dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None, None
    which = {2: 0, 3: 1, 5: 2, 6: 3}[n]
    if sep == "年":
        style = ["yyyy年MM月", "yyyy年MM月dd日", "yyyy年MM月dd日 HH:mm", "yyyy年MM月dd日 HH:mm:ss"][which]
    else:
        style = ["yyyy-MM", "yyyy-MM-dd", "yyyy-MM-dd HH:mm", "yyyy-MM-dd HH:mm:ss"][which].replace("-", sep)
    return ts, style


def render(ts, style):
    out = style.replace("yyyy", f"{ts.year:04d}").replace("MM", f"{ts.month:02d}").replace("dd", f"{ts.day:02d}")
    return out.replace("HH", f"{ts.hour:02d}").replace("mm", f"{ts.minute:02d}").replace("ss", f"{ts.second:02d}")


def add_months(ts, months):
    total = ts.year * 12 + ts.month - 1 + months
    y, m = divmod(total, 12)
    day = min(ts.day, calendar.monthrange(y, m + 1)[1])
    return ts.replace(year=y, month=m + 1, day=day)
