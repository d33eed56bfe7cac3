"""Frequent item sets and association rules with Spark ML's parallel FP-growth."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth, FPGrowthModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableworks.operators.matrices import multiply_blocks
from tableworks.operators.ranking import global_row_number
from tableworks.session import checkpointed


def baskets_from_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One basket per line: items split on runs of spaces, empty pieces dropped,
    repeated items counted once; other columns stay.  Empty baskets stay (they count in N)."""
    items = F.filter(F.split(F.col(line_col), " +"), lambda x: x != "")
    return lines.select(*[c for c in lines.columns if c != line_col], F.array_distinct(items).alias("items"))


def fit_itemsets(baskets: DataFrame, min_support: float, min_confidence: float = 0.8,
                 num_partitions: int | None = None, materialize: bool = True) -> FPGrowthModel:
    """Fit FP-growth; an item set is frequent when freq >= min_support * N.

    FP-growth passes over its input several times (count, item frequencies,
    conditional trees); with ``materialize`` the baskets are checkpointed once so
    those passes do not recompute whatever built them.
    """
    if materialize:
        baskets = checkpointed(baskets.select("items"))
    fp = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence)
    if num_partitions:
        fp = fp.setNumPartitions(num_partitions)
    return fp.fit(baskets)


def frequent_itemsets(model: FPGrowthModel, min_size: int = 2) -> DataFrame:
    """(items sorted by code point, freq) for sets of at least ``min_size`` items."""
    return model.freqItemsets.where(F.size("items") >= min_size) \
        .select(F.sort_array("items").alias("items"), F.col("freq").cast("bigint"))


def recommend(baskets: DataFrame, model: FPGrowthModel, rules: DataFrame) -> DataFrame:
    """(basket_id, item, confidence): what the rules suggest to each basket and it lacks.

    ``baskets`` has (basket_id, items).  A basket meets a rule only through the rarest
    item of the rule's antecedent, so common items do not multiply the candidates.
    """
    freq = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), "freq")
    anchored = (rules.select("*", F.explode("antecedent").alias("item")).join(freq, "item")
                .groupBy("antecedent", "consequent", "confidence")
                .agg(F.min_by("item", F.struct("freq", "item")).alias("item")))
    met = (baskets.select("*", F.explode("items").alias("item")).join(anchored, "item")
           .where((F.size(F.array_except("antecedent", "items")) == 0)
                  & ~F.array_contains("items", F.col("consequent"))))
    return met.groupBy("basket_id", F.col("consequent").alias("item")).agg(F.max("confidence").alias("confidence"))


def association_rules(model: FPGrowthModel, min_confidence: float) -> DataFrame:
    """Rules X => y with one consequent: confidence freq(X+y)/freq(X), support freq(X+y)/N."""
    rules = model.associationRules.where(F.col("confidence") >= min_confidence)
    return rules.select(F.sort_array("antecedent").alias("antecedent"),
                        F.element_at("consequent", 1).alias("consequent"),
                        F.col("confidence").cast("double"), F.col("support").cast("double"))


def common_groups(rows: DataFrame, group: str, item: str) -> DataFrame:
    """Pairs of different items and the number of groups that hold both: ``item``, ``other``, ``n_common``,
    ``n_item`` and ``n_other`` (groups of each).

    The groups and items form a matrix of zeros and ones.  Its transpose times itself, computed
    block by block, counts the common groups, so a group of very many items never has its
    pairs listed one by one and no task holds a whole group.
    """
    held = checkpointed(rows.select(group, item).distinct())
    # The largest groups come first, so that few blocks are full and the others nearly empty.
    groups = global_row_number(held.groupBy(group).count(), [F.desc("count"), F.asc(group)], "i", "bigint").drop("count")
    sizes = held.groupBy(item).agg(F.count("*").alias("n"))
    items = checkpointed(global_row_number(sizes, [F.desc("n"), F.asc(item)], "j", "bigint"))
    cells = checkpointed(held.join(groups, group).join(items, item).select("i", "j", F.lit(1.0).alias("v")))
    # Two items have as many groups in common either way: each pair is counted once and listed twice at the end.
    common = multiply_blocks(cells.select(F.col("j").alias("i"), F.col("i").alias("j"), "v"), cells, upper=True).where("i < k")
    first = items.select(F.col("j").alias("i"), F.col(item).alias("item"), F.col("n").alias("n_item"))
    second = items.select(F.col("j").alias("k"), F.col(item).alias("other"), F.col("n").alias("n_other"))
    # Hashing the items for the last join spares a sort of the pairs, which callers mostly sort themselves.
    pairs = common.join(first, "i").join(second.hint("shuffle_hash"), "k")
    return pairs.select(F.col("v").cast("bigint").alias("n_common"), F.expr(
        "stack(2, item, other, n_item, n_other, other, item, n_other, n_item) AS (item, other, n_item, n_other)"
    )).select("item", "other", "n_common", "n_item", "n_other")
