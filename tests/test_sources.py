"""Folder readers: landing-file line numbering and recursive file listings."""

from __future__ import annotations

import os
from collections import Counter
from tableworks.sources.landing import read_landing


def test_landing_line_numbers_survive_split_files(spark, scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    expected = Counter()
    for f, n in (("a.txt", 5000), ("b.txt", 3), ("c.txt", 1)):
        with open(os.path.join(folder, f), "w", encoding="utf-8") as out:
            for i in range(1, n + 1):
                # Made-up landing lines; only their position matters here.
                out.write(f"'{f}-{i}','x'\n")
                expected[(f, i, f"'{f}-{i}','x'")] += 1
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_landing(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert Counter((os.path.basename(r.file_name), r.line_no, r.line) for r in got) == expected
