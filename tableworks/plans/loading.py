"""Landing, loading and keyed-table maintenance jobs.

The keyed sales table is built from the landing lines (``landed_lines``): each
valid line is a version of a sale and the latest version per sale_id is kept.  The
jobs here export, archive, bulk-load, upsert, insert, update and delete against it,
and test membership of source keys in it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.operators.keyed import (
    add_column, current_sales, delete_rows, differing_rows, insert_rows, update_rows, upsert_rows)
from tableworks.operators.membership import bloom_spec, build_bloom, probe_bloom, semi_join
from tableworks.plans.sales import CURRENT_SALES_SQL, sales
from tableworks.session import checkpointed, run_folder
from tableworks.sources.catalog import EXTRACT_COLUMNS, SALES_STRING_COLUMNS, read_table
from tableworks.sources.files import list_folder, write_bucketed
from tableworks.sources.landing import archive_landing, bulk_load, landing_lines, move_landing_files
from tableworks.sources.tables import write_keyed

log = logging.getLogger(__name__)


class LoadFailed(RuntimeError):
    """A load stage did not complete; nothing after it ran."""


def landed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_lines", spread=True)


def loaded_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed sales table as loaded from the landing lines (one row per sale_id)."""
    table, _ = bulk_load(landed(spark, data_dir))
    return table


def sales_bulk_load_job(spark: SparkSession, data_dir: str, table_root: str | None = None,
                        rejects_path: str | None = None) -> DataFrame:
    """Load the landing lines into a table keyed by sale_id; bad lines go to rejects.

    Rejects keep file_name, line_no, line and a reason.  Any failure while writing
    raises ``LoadFailed``, so a partial load is never reported as done.
    """
    table, rejects = bulk_load(landed(spark, data_dir), materialize=True)
    root = table_root or run_folder(spark, "sales_keyed")
    try:
        rejects.write.mode("overwrite").parquet(rejects_path or f"{root}_rejects")
        path = write_keyed(table, spark, root, ["sale_id"])
    except Exception as exc:
        raise LoadFailed(f"bulk load into {root} did not complete") from exc
    return spark.read.parquet(path)


def sales_landing_export_job(spark: SparkSession, data_dir: str, landing_dir: str | None = None) -> DataFrame:
    """Write every sales row as a single-quoted landing line, appending to the landing folder."""
    lines = landing_lines(sales(spark, data_dir))
    lines.write.mode("append").text(landing_dir or run_folder(spark, "landing"))
    # Not read back from the files: a field may hold a line break.
    return lines


def sales_landing_archive_job(spark: SparkSession, data_dir: str, run_date: str = "2019-06-01",
                              archive_root: str | None = None, landing_root: str | None = None) -> DataFrame:
    """Archive the current landing lines under ``run_date`` and empty the landing area.

    The files in ``landing_root`` move to ``<landing_root>-bak/<run_date>`` after their lines are
    archived, so a later extract lands in an empty area and no line is read twice.
    """
    root = archive_root or run_folder(spark, "landing_archive")
    archived = archive_landing(spark, landed(spark, data_dir), root, run_date)
    if landing_root:
        move_landing_files(spark, landing_root, f"{landing_root}-bak", run_date)
    return archived


def landing_files_move_job(spark: SparkSession, parent: str, run_date: str = "2019-05-17") -> DataFrame:
    """Move the files of ``<parent>/data`` to ``<parent>/data-bak/<run_date>``; (path, length) of all files in both."""
    move_landing_files(spark, f"{parent}/data", f"{parent}/data-bak", run_date)
    return (list_folder(spark, parent).where("NOT is_folder").where(F.col("path").rlike("^data(-bak)?/"))
            .select("path", "length"))


def sales_keyed_upsert_job(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Upsert the latest version of every source sale into the loaded keyed table,
    writing the merged table to a new location."""
    target = loaded_table(spark, data_dir)
    changes = current_sales(sales(spark, data_dir)).select(*EXTRACT_COLUMNS)
    merged = upsert_rows(target, changes, ["sale_id"], changes_unique=True)
    path = write_keyed(merged, spark, table_root or run_folder(spark, "sales_keyed"), ["sale_id"])
    return spark.read.parquet(path)


def keyed_insert_job(spark: SparkSession, data_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Insert source rows whose key is new; rejects carry null_key,
    duplicate_in_batch or key_exists and are written beside the table."""
    target = loaded_table(spark, data_dir)
    batch = sales(spark, data_dir).select(*EXTRACT_COLUMNS)
    table, rejects = insert_rows(target, batch, ["sale_id"], materialize=True)
    rejects.write.mode("overwrite").parquet(rejects_path or run_folder(spark, "keyed_insert_rejects"))
    return table


KEYED_VIEW = ["sale_id", "product_code", "quantity", "amount", "ts"]


def keyed_update_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set quantity and amount of current sales from the loaded table's rows."""
    target = current_sales(sales(spark, data_dir))
    changes = loaded_table(spark, data_dir)
    return update_rows(target, changes, ["sale_id"], ["quantity", "amount"]).select(*KEYED_VIEW)


def keyed_delete_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove current sales whose key was loaded from the landing lines."""
    target = current_sales(sales(spark, data_dir))
    doomed = loaded_table(spark, data_dir).select("sale_id")
    return delete_rows(target, doomed, ["sale_id"]).select(*KEYED_VIEW)


def keyed_add_column_job(spark: SparkSession, data_dir: str, name: str = "added", default: float = 12.345,
                         table: str = "sales_keyed_current", path: str | None = None) -> DataFrame:
    """Store current sales as a table, then add a DOUBLE column with a default.

    ``ALTER TABLE ... ADD COLUMNS ... DEFAULT`` changes the stored schema, so every
    later read sees the default on rows written before the column existed.
    """
    location = path or run_folder(spark, "sales_keyed_current")
    cur = current_sales(sales(spark, data_dir)).select("sale_id", "product_code", "quantity", "amount")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    cur.write.mode("overwrite").option("path", location).format("parquet").saveAsTable(table)
    try:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({name} DOUBLE DEFAULT {float(default)!r})")
        return spark.table(table)
    except Exception as exc:
        # Catalogs without column defaults still get the column; the value is filled on read.
        log.warning("column default not supported here (%s); filling on read", exc)
        return add_column(spark.table(table), name, "double", default)


def keyed_bucketed_write_job(spark: SparkSession, data_dir: str, buckets: int = 16,
                             compression: str = "snappy", table: str = "sales_keyed_bucketed",
                             path: str | None = None) -> DataFrame:
    """Save current sales as a table hashed into ``buckets`` on sale_id, replacing an older one."""
    cur = current_sales(sales(spark, data_dir))
    return write_bucketed(spark, cur, table, path or run_folder(spark, "sales_keyed_bucketed"),
                          ["sale_id"], buckets, compression)


def sales_reconcile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale that the loaded table lacks, has in excess or holds with other values.

    Landing text keeps neither empty strings nor fractions of a second, so an empty
    string equals NULL here and times are compared to the second.
    """
    compared = {c: F.col(c) for c in EXTRACT_COLUMNS[1:]}
    compared |= {c: F.nullif(F.col(c), F.lit("")) for c in SALES_STRING_COLUMNS}
    compared |= {c: F.substring(F.col(c).cast("string"), 1, 19) for c in ("ts", "created_at")}
    return differing_rows(current_sales(sales(spark, data_dir)), loaded_table(spark, data_dir), "sale_id", compared)


PROBE_VIEW = ["sale_id", "product_code", "amount"]


def loaded_key_semi_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rows whose sale_id is already in the loaded table, exactly."""
    probe = sales(spark, data_dir).select(*PROBE_VIEW)
    return semi_join(probe, loaded_table(spark, data_dir), "sale_id")


def loaded_key_bloom_prefilter_job(spark: SparkSession, data_dir: str, expected: int | None = None,
                                   fpp: float = 0.01) -> DataFrame:
    """Source rows whose sale_id may already be loaded, by a Bloom filter of the loaded keys.

    ``expected`` defaults to the number of loaded keys (one count on the key column).
    """
    # The keys are counted and then hashed: materialize them once instead of loading twice.
    keys = checkpointed(loaded_table(spark, data_dir).select("sale_id"))
    n = expected if expected is not None else keys.count()
    spec = bloom_spec(n, fpp)
    bloom = build_bloom(keys, "sale_id", spec)
    return probe_bloom(sales(spark, data_dir).select(*PROBE_VIEW), "sale_id", bloom, spec)


# DuckDB statements for the loading and keyed jobs.  The landing-line
# rules are restated with RE2: fields split on commas outside single quotes,
# backslash escapes inside quotes, empty fields NULL, strict integers and times.

_FIELD_RE2 = r"(?:'(?:[^'\\]|\\.)*'|[^,'])*"
_Q = _FIELD_RE2.replace("'", "''")

LOADED_SQL = rf"""
WITH raw AS (
  SELECT file_name, line_no, line,
         regexp_full_match(line, '(?s){_Q}(?:,{_Q})*') AS shape_ok,
         list_transform(regexp_extract_all(',' || line, '(?s),({_Q})', 1), lambda x: nullif(
           CASE WHEN regexp_full_match(x, '(?s)''(?:[^''\\]|\\.)*''')
                  THEN regexp_replace(substr(x, 2, length(x) - 2), '(?s)\\(.)', '\1', 'g')
                WHEN strpos(x, '''') = 0 THEN x
                ELSE regexp_replace(regexp_replace(x, '(?s)''((?:[^''\\]|\\.)*)''', '\1', 'g'),
                                    '(?s)\\(.)', '\1', 'g') END, '')) AS f
  FROM landed_lines),
typed AS (
  SELECT file_name, line_no, line, shape_ok, f,
         f[1] AS sale_id, f[2] AS sale_year, f[3] AS sale_month, f[4] AS sale_date, f[5] AS institution_code,
         f[6] AS customer_code, f[7] AS product_code, f[8] AS brand, f[9] AS product_level, f[10] AS city_code,
         f[11] AS province_code,
         CASE WHEN regexp_full_match(f[12], '-?[0-9]+') THEN TRY_CAST(f[12] AS INT) END AS quantity,
         CASE WHEN regexp_full_match(f[13], '-?[0-9]+') THEN TRY_CAST(f[13] AS INT) END AS amount,
         CASE WHEN regexp_full_match(f[14], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                   AND substr(f[14], 15, 2) <= '59' AND substr(f[14], 18, 2) <= '59'
              THEN try_strptime(f[14], '%Y-%m-%d %H:%M:%S') END AS ts,
         CASE WHEN regexp_full_match(f[15], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                   AND substr(f[15], 15, 2) <= '59' AND substr(f[15], 18, 2) <= '59'
              THEN try_strptime(f[15], '%Y-%m-%d %H:%M:%S') END AS created_at
  FROM raw),
valid AS (
  SELECT * FROM typed
  WHERE trim(line) <> '' AND shape_ok AND len(f) = 15 AND sale_id IS NOT NULL
    AND (f[12] IS NULL OR quantity IS NOT NULL) AND (f[13] IS NULL OR amount IS NOT NULL)
    AND (f[14] IS NULL OR ts IS NOT NULL) AND (f[15] IS NULL OR created_at IS NOT NULL))
SELECT sale_id, sale_year, sale_month, sale_date, institution_code, customer_code, product_code, brand,
       product_level, city_code, province_code, quantity, amount, CAST(ts AS TIMESTAMP) AS ts,
       CAST(created_at AS TIMESTAMP) AS created_at
FROM (SELECT *, row_number() OVER (PARTITION BY sale_id
                                   ORDER BY ts DESC NULLS LAST, file_name DESC, line_no DESC) AS rn FROM valid)
WHERE rn = 1
"""

_COLS = ", ".join(EXTRACT_COLUMNS)

KEYED_UPSERT_SQL = f"""
WITH loaded AS ({LOADED_SQL}), cur AS (SELECT {_COLS} FROM ({CURRENT_SALES_SQL}))
SELECT * FROM cur
UNION ALL SELECT * FROM loaded WHERE sale_id NOT IN (SELECT sale_id FROM cur)
"""

KEYED_INSERT_SQL = f"""
WITH loaded AS ({LOADED_SQL}),
batch AS (SELECT {_COLS}, count(*) OVER (PARTITION BY sale_id) AS n FROM erp_saleinfo)
SELECT * FROM loaded
UNION ALL
SELECT {_COLS} FROM batch WHERE sale_id IS NOT NULL AND n = 1 AND sale_id NOT IN (SELECT sale_id FROM loaded)
"""

KEYED_UPDATE_SQL = f"""
WITH loaded AS ({LOADED_SQL}), cur AS ({CURRENT_SALES_SQL})
SELECT c.sale_id, c.product_code,
       CASE WHEN l.sale_id IS NOT NULL THEN l.quantity ELSE c.quantity END AS quantity,
       CASE WHEN l.sale_id IS NOT NULL THEN l.amount ELSE c.amount END AS amount, c.ts
FROM cur c LEFT JOIN loaded l ON c.sale_id = l.sale_id
"""

KEYED_DELETE_SQL = f"""
WITH loaded AS ({LOADED_SQL}), cur AS ({CURRENT_SALES_SQL})
SELECT sale_id, product_code, quantity, amount, ts FROM cur WHERE sale_id NOT IN (SELECT sale_id FROM loaded)
"""

_CHANGED = ", ".join(
    f"CASE WHEN {f'nullif(c.{n}, {chr(39) * 2})' if n in SALES_STRING_COLUMNS else f'c.{n}'} "
    f"IS DISTINCT FROM l.{n} THEN '{n}' END" for n in EXTRACT_COLUMNS[1:13]) + "".join(
    f", CASE WHEN date_trunc('second', c.{n}) IS DISTINCT FROM l.{n} THEN '{n}' END" for n in ("ts", "created_at"))

RECONCILE_SQL = f"""
WITH loaded AS ({LOADED_SQL}), cur AS ({CURRENT_SALES_SQL}),
pairs AS (
  SELECT c.sale_id, list_filter([{_CHANGED}], lambda x: x IS NOT NULL) AS changed
  FROM cur c JOIN loaded l ON c.sale_id = l.sale_id)
SELECT sale_id, 'changed' AS status, changed AS changed_columns FROM pairs WHERE len(changed) > 0
UNION ALL SELECT sale_id, 'missing', NULL FROM cur WHERE sale_id NOT IN (SELECT sale_id FROM loaded)
UNION ALL SELECT sale_id, 'extra', NULL FROM loaded WHERE sale_id NOT IN (SELECT sale_id FROM cur)
"""

SEMI_JOIN_SQL = f"""
WITH loaded AS ({LOADED_SQL})
SELECT sale_id, product_code, amount FROM erp_saleinfo WHERE sale_id IN (SELECT sale_id FROM loaded)
"""
