"""People parsing and age bands, basket mining, LIBSVM points and the decision
tree, each against a plain-Python version of the same rules."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tableworks.plans import mining, people
from tests.helpers import assert_same_rows


def py_people(rows):
    out, rejects = [], 0
    for r in rows:
        line = r["line"]
        if line.endswith("\r"):
            line = line[:-1]
        fields = line.split(",")
        while fields and fields[-1] == "":
            fields.pop()
        if len(fields) != 3:
            rejects += 1
            continue
        a = fields[2]
        age = int(a) if re.fullmatch(r"-?[0-9]+", a) and -2**31 <= int(a) < 2**31 else -1
        out.append((r["file_name"], r["line_no"], fields[0], fields[1], age))
    return out, rejects


def band(age):
    return "child" if 1 <= age <= 17 else "young" if 18 <= age <= 27 else "old"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_people(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    rows = pq.read_table(os.path.join(d, "people_lines.parquet")).to_pylist()
    parsed, _ = py_people(rows)
    assert_same_rows(people.people_parse_job(spark, d), Counter(parsed))
    per_name = defaultdict(Counter)
    for p in parsed:
        per_name[p[2]][band(p[4])] += 1
    exp = Counter((n, b, c[b]) for n, c in per_name.items() for b in ("child", "young", "old"))
    assert_same_rows(people.people_age_bands_job(spark, d), exp)
    totals = Counter(band(p[4]) for p in parsed)
    assert_same_rows(people.people_age_band_totals_job(spark, d),
                     Counter((b, totals[b]) for b in ("child", "young", "old")))


def apriori(baskets, min_count, min_size):
    items = Counter(i for b in baskets for i in b)
    level = [frozenset([i]) for i, c in items.items() if c >= min_count]
    found = {s: items[next(iter(s))] for s in level}
    k = 1
    while level:
        k += 1
        cands = {a | b for a in level for b in level if len(a | b) == k}
        counts = Counter()
        for b in baskets:
            for c in cands:
                if c <= b:
                    counts[c] += 1
        level = [c for c in cands if counts[c] >= min_count]
        found.update({c: counts[c] for c in level})
    return {s: n for s, n in found.items() if len(s) >= min_size}, found


def test_basket_itemsets_and_rules(spark, sf01):
    lines = pq.read_table(os.path.join(sf01, "basket_lines.parquet")).to_pylist()
    baskets = [frozenset(x for x in r["line"].split(" ") if x) for r in lines]
    n = len(baskets)
    sets, everything = apriori(baskets, 0.3 * n, 2)
    assert_same_rows(mining.basket_frequent_itemsets_job(spark, sf01),
                     Counter((tuple(sorted(s)), c) for s, c in sets.items()))
    rules = Counter()
    for s, c in sets.items():
        for y in s:
            x = s - {y}
            conf = c / everything[x]
            if conf >= 0.8:
                rules[(tuple(sorted(x)), y, conf, c / n)] += 1
    assert_same_rows(mining.basket_association_rules_job(spark, sf01), rules)


def test_low_support_itemsets(spark, sf01):
    lines = pq.read_table(os.path.join(sf01, "basket_lines.parquet")).to_pylist()
    baskets = [frozenset(x for x in r["line"].split(" ") if x) for r in lines]
    sets, _ = apriori(baskets, 0.05 * len(baskets), 2)
    assert_same_rows(mining.basket_frequent_itemsets_job(spark, sf01, min_support=0.05),
                     Counter((tuple(sorted(s)), c) for s, c in sets.items()))


def py_libsvm(rows):
    num = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
    good = []
    for r in rows:
        line = r["line"].strip(" \t")
        if not re.fullmatch(num + r"(?:[ \t]+[0-9]+:" + num + r")*", line):
            continue
        parts = re.split(r"[ \t]+", line)
        idx = [int(p.split(":")[0]) - 1 for p in parts[1:]]
        if any(i < 0 for i in idx) or any(b <= a for a, b in zip(idx, idx[1:])):
            continue
        good.append((r["line_id"], float(parts[0]), tuple(idx), tuple(float(p.split(":")[1]) for p in parts[1:])))
    width = max((max(g[2]) + 1 for g in good if g[2]), default=0)
    return [(g[0], g[1], width, g[2], g[3]) for g in good]
