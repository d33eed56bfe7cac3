"""Store copies, reconciliation, basket recommendations and word counts of text folders."""

import os

import pytest

from tableworks.operators.mining import association_rules, baskets_from_lines, fit_itemsets
from tableworks.plans import loading, mining, text
from tableworks.sources.catalog import read_table
from tableworks.sources.stores import Store, copy_table
from tests.helpers import assert_same_rows, duck_rows, rows_of


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reconcile_matches_sql(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    assert_same_rows(loading.sales_reconcile_job(spark, d),
                     duck_rows(d, loading.RECONCILE_SQL, ["landed_lines", "erp_saleinfo"]))


def test_copies_keep_every_value_and_replace_the_target(spark, scratch):
    rows = spark.createDataFrame([(1, ""), (2, None), (3, " Line\nbreak "), (4, "x")], "k int, v string")
    source, target = Store("parquet", f"{scratch}/from"), Store("orc", f"{scratch}/to", {"compression": "zlib"})
    source.replace(rows)
    target.replace(rows.limit(1))
    for _ in range(2):
        copied = copy_table(spark, source, target)
        assert copied.schema == rows.schema and rows_of(copied) == rows_of(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recommendations_match_every_rule_tried_on_every_basket(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    lines = read_table(spark, d, "basket_lines")
    rules = association_rules(fit_itemsets(baskets_from_lines(lines), 0.1, 0.5), 0.5).collect()
    expected = {}
    for basket in lines.collect():
        items = set(basket.line.split(" ")) - {""}
        for r in rules:
            if items.issuperset(r.antecedent) and r.consequent not in items:
                key = (basket.basket_id, r.consequent)
                expected[key] = max(expected.get(key, 0), r.confidence)
    got = mining.basket_recommendations_job(spark, d, min_support=0.1).collect()
    assert len(got) == len(expected) and {(r.basket_id, r.item): r.confidence for r in got} == expected


def test_words_of_a_folder_do_not_depend_on_its_files(spark, scratch):
    texts = ["a b\tA", "a,b  a\r\nc", "", "　x a"]
    for name, parts in {"one": [texts], "many": [[t] for t in texts]}.items():
        os.makedirs(f"{scratch}/{name}")
        for i, part in enumerate(parts):
            with open(f"{scratch}/{name}/{i}.txt", "w", encoding="utf-8", newline="") as f:
                f.write("\n".join(part))
        counts = text.text_folder_word_count_job(spark, f"{scratch}/{name}", f"{scratch}/{name}_counts")
        assert dict(map(tuple, counts.collect())) == {"a": 3, "b": 1, "A": 1, "a,b": 1, "c": 1, "　x": 1}
        assert spark.read.text(f"{scratch}/{name}_counts").where("value = 'a\t3'").count() == 1
