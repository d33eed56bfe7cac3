"""Keyed-table maintenance as DataFrame-to-DataFrame merges.

A keyed table is an ordinary DataFrame plus its key columns.  Merges return a new
DataFrame; callers save it with a normal writer to a new location (never over the
table being read).  Every merge shuffles each side once on the key; no step holds
a whole key group in memory, so a hot key holding a third of the rows is fine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableworks.session import checkpointed


def latest_rows(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the row greatest by ``order_by``, then by the remaining
    columns in table order, NULL lowest.

    Implemented as ``max(struct(...))`` per key.  Spark runs it as a partial
    aggregate before the shuffle, so duplicates of a hot key collapse map-side
    instead of all landing in one task (a window ``row_number`` could not).
    The full-width struct makes the choice deterministic even between exact copies.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    fields = list(order_by) + rest
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in fields]).select(*df.columns)


# Tie-break order for sales versions: latest ts, then created_at, amount, quantity, dr,
# then the string columns in table order (taken care of by latest_rows).
SALES_VERSION_ORDER = ["ts", "created_at", "amount", "quantity", "dr"]


def current_sales(sales: DataFrame) -> DataFrame:
    """The current version of each sale: one row per sale_id."""
    order = [c for c in SALES_VERSION_ORDER if c in sales.columns]
    return latest_rows(sales, ["sale_id"], order)


def upsert_rows(target: DataFrame, changes: DataFrame, keys: Sequence[str],
                order_by: Sequence[str] | None = None, changes_unique: bool = False) -> DataFrame:
    """Insert or replace by key.

    Per key the latest change (by ``order_by``, then all columns) wins and replaces
    the target row in every column, NULLs included.  Keys without a change keep
    their target row.  Applying the same changes twice gives the same table.
    ``changes_unique`` says the changes already hold one row per key.
    """
    keys = list(keys)
    changes = changes.select(*target.columns)
    kept = changes if changes_unique else latest_rows(changes, keys, list(order_by or []))
    # NULL is a key value of its own (as in the grouping that built the table), so
    # the match is null-safe; Spark still plans it as an equi-join on the keys.
    incoming = kept.select(*[F.col(k).alias(f"_k_{k}") for k in keys])
    match = [target[k].eqNullSafe(incoming[f"_k_{k}"]) for k in keys]
    untouched = target.join(incoming, on=match, how="left_anti")
    return untouched.unionByName(kept)


def insert_rows(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                materialize: bool = False) -> tuple[DataFrame, DataFrame]:
    """Insert new rows; return ``(table, rejects)``.

    A batch row is rejected with ``null_key`` when a key is NULL,
    ``duplicate_in_batch`` when its key repeats in the batch, else ``key_exists``
    when the target has the key.  The repeat count is a partial aggregate joined
    back on the key, so a hot key is split by AQE's skew-join handling rather than
    buffered whole in one window partition.  With ``materialize`` the marked batch
    is checkpointed once and both outputs read it.
    """
    keys = list(keys)
    batch = batch.select(*target.columns)
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    counts = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    existing = target.select(*keys).distinct().withColumn("_exists", F.lit(True))
    marked = (batch.join(counts, on=keys, how="left")
              .join(existing, on=keys, how="left")
              .withColumn("reason",
                          F.when(null_key, F.lit("null_key"))
                          .when(F.col("_n") > 1, F.lit("duplicate_in_batch"))
                          .when(F.col("_exists"), F.lit("key_exists"))))
    if materialize:
        marked = checkpointed(marked)
    accepted = marked.where(F.col("reason").isNull()).select(*target.columns)
    rejects = marked.where(F.col("reason").isNotNull()).select(*target.columns, "reason")
    return target.unionByName(accepted), rejects


def update_rows(target: DataFrame, changes: DataFrame, keys: Sequence[str],
                columns: Sequence[str]) -> DataFrame:
    """Set ``columns`` of existing rows from ``changes`` (one row per key).

    Keys missing from the target add nothing; a NULL in a change is written.
    """
    keys = list(keys)
    renamed = changes.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in columns]) \
        .withColumn("_matched", F.lit(True))
    joined = target.join(renamed, on=keys, how="left")
    out = []
    for c in target.columns:
        if c in columns:
            out.append(F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def delete_rows(target: DataFrame, doomed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop target rows whose key appears in ``doomed``; idempotent."""
    keys = list(keys)
    return target.join(doomed.select(*keys).distinct(), on=keys, how="left_anti")


def differing_rows(source: DataFrame, loaded: DataFrame, key: str, compared: dict[str, Column]) -> DataFrame:
    """(key, status, changed_columns) for every key that is not the same on both sides.

    Both sides hold one row per key.  ``compared`` maps each column to the expression
    that is compared, so that a side that stores values less exactly still matches.
    ``status`` is ``missing`` (only in source), ``extra`` (only loaded) or ``changed``.
    """
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(key, F.struct(*[e.alias(c) for c, e in compared.items()]).alias(name))

    both = side(source, "_source").join(side(loaded, "_loaded"), key, "full_outer")
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"_source.{c}").eqNullSafe(F.col(f"_loaded.{c}")), F.lit(c)) for c in compared]))
    status = (F.when(F.col("_loaded").isNull(), "missing").when(F.col("_source").isNull(), "extra")
              .when(F.size(changed) > 0, "changed"))
    return (both.select(key, status.alias("status"), changed.alias("_changed")).where("status IS NOT NULL")
            .select(key, "status", F.when(F.col("status") == "changed", F.col("_changed")).alias("changed_columns")))


def add_column(df: DataFrame, name: str, data_type: str, default) -> DataFrame:
    """Add a column holding ``default`` on every existing row."""
    return df.withColumn(name, F.lit(default).cast(data_type))


__all__ = [
    "SALES_VERSION_ORDER", "latest_rows", "current_sales", "upsert_rows",
    "insert_rows", "update_rows", "delete_rows", "differing_rows", "add_column",
]
