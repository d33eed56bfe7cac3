"""Landing files: single-quoted, comma-separated sales text.

Format of one line: the 15 extract columns in order, each wrapped in single quotes,
joined by commas without spaces.  Inside a field a backslash is written ``\\\\`` and
a single quote ``\\'``; NULL is written ``''`` (the same as an empty string).  Times
are ``yyyy-MM-dd HH:mm:ss``.

Parsing and writing are native regex/string expressions, so a landing folder of any
size is read and written by ordinary parallel text scans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.operators.keyed import latest_rows
from tableworks.operators.relational import fence
from tableworks.session import checkpointed
from tableworks.sources.catalog import EXTRACT_COLUMNS
from tableworks.sources.files import move_files
from tableworks.sources.tables import fs_and_path, list_children

# Repeats are possessive: each has one way to match, and long fields need no stack.
_QUOTED = r"'(?:[^'\\]|\\.)*+'"
_FIELD = r"(?:" + _QUOTED + r"|[^,'])*+"
# A whole line: fields separated by commas outside quotes; an unterminated quote fails.
LINE_SHAPE = r"(?s)^" + _FIELD + r"(?:," + _FIELD + r")*+\z"
# Each field with the comma before it; the line is prefixed with one comma first.
FIELD_AFTER_COMMA = r"(?s)," + "(" + _FIELD + ")"

INT_TEXT = r"^-?[0-9]+\z"
TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

INT_COLUMNS = ["quantity", "amount"]
TIME_COLUMNS = ["ts", "created_at"]


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def field_content(field: Column) -> Column:
    """Unquoted content of one field; an empty field is NULL."""
    whole_quoted = field.rlike(r"(?s)^" + _QUOTED + r"\z")
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    content = (F.when(whole_quoted, _unescape(inner))
               .when(~field.contains("'"), field)
               .otherwise(_unescape(F.regexp_replace(field, r"(?s)'((?:[^'\\]|\\.)*+)'", "$1"))))
    return F.nullif(content, F.lit(""))


def strict_int(text: Column) -> Column:
    """INT of an optional minus and digits within range, else NULL."""
    return F.when(text.rlike(INT_TEXT), text.try_cast("int"))


def strict_time(text: Column) -> Column:
    """TIMESTAMP_NTZ of a valid ``yyyy-MM-dd HH:mm:ss`` text, else NULL."""
    def part(start: int, n: int) -> Column:
        return F.substring(text, start, n).cast("int")

    ok = text.rlike(TIME_TEXT) & (part(15, 2) <= 59) & (part(18, 2) <= 59)
    return F.when(ok, F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2),
                                               part(12, 2), part(15, 2), part(18, 2)))


def parse_landing_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Split and type landing lines; adds the 15 typed columns plus ``reason``
    (NULL for a valid line)."""
    line = F.col(line_col)
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_AFTER_COMMA), 1)
    staged = lines.withColumn("_shape_ok", line.rlike(LINE_SHAPE)) \
        .withColumn("_fields", F.when(F.col("_shape_ok"), fields))
    raw = {c: field_content(F.get(F.col("_fields"), i)) for i, c in enumerate(EXTRACT_COLUMNS)}
    staged = staged.select("*", *[raw[c].alias(f"_raw_{c}") for c in EXTRACT_COLUMNS])
    raw = {c: F.col(f"_raw_{c}") for c in EXTRACT_COLUMNS}
    typed = []
    for c in EXTRACT_COLUMNS:
        if c in INT_COLUMNS:
            typed.append(strict_int(raw[c]).alias(c))
        elif c in TIME_COLUMNS:
            typed.append(strict_time(raw[c]).alias(c))
        else:
            typed.append(raw[c].alias(c))
    bad_int = {c: raw[c].isNotNull() & strict_int(raw[c]).isNull() for c in INT_COLUMNS}
    bad_time = {c: raw[c].isNotNull() & strict_time(raw[c]).isNull() for c in TIME_COLUMNS}
    reason = (F.when(F.trim(line) == "", F.lit("blank"))
              .when(~F.col("_shape_ok"), F.lit("unbalanced_quotes"))
              .when(F.size("_fields") != len(EXTRACT_COLUMNS), F.lit("field_count"))
              .when(raw["sale_id"].isNull(), F.lit("null_key"))
              .when(bad_int["quantity"], F.lit("bad_quantity"))
              .when(bad_int["amount"], F.lit("bad_amount"))
              .when(bad_time["ts"], F.lit("bad_ts"))
              .when(bad_time["created_at"], F.lit("bad_created_at")))
    keep = [c for c in lines.columns]
    return fence(staged.select(*keep, *typed, reason.alias("reason")))


def bulk_load(lines: DataFrame, materialize: bool = False) -> tuple[DataFrame, DataFrame]:
    """``(table, rejects)`` from landing lines with (file_name, line_no, line).

    The table has one row per sale_id from its valid line with the latest ts (NULL
    lowest), ties going to the greater file_name, then the greater line_no.  Every
    other line is a reject with a reason.  With ``materialize`` the parsed lines
    are checkpointed once, so writing both outputs parses each line only once.
    """
    parsed = parse_landing_lines(lines)
    if materialize:
        parsed = checkpointed(parsed)
    valid = parsed.where(F.col("reason").isNull()).select(*EXTRACT_COLUMNS, "file_name", "line_no")
    rejects = parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    table = latest_rows(valid, ["sale_id"], ["ts", "file_name", "line_no"]).select(*EXTRACT_COLUMNS)
    return table, rejects


def _quote(value: Column) -> Column:
    escaped = F.replace(F.replace(value, F.lit("\\"), F.lit("\\\\")), F.lit("'"), F.lit("\\'"))
    return F.concat(F.lit("'"), F.coalesce(escaped, F.lit("")), F.lit("'"))


def landing_lines(df: DataFrame) -> DataFrame:
    """One landing line per row of the 15 extract columns (``line`` column)."""
    parts = []
    for c in EXTRACT_COLUMNS:
        dtype = dict(df.dtypes)[c]
        if dtype.startswith("timestamp"):
            # To the second, and without a detour through the session's time zone.
            text = F.substring(F.col(c).cast("string"), 1, 19)
        else:
            text = F.col(c).cast("string")
        parts.append(_quote(text))
    return df.select(F.concat_ws(",", *parts).alias("line"))


def write_landing(df: DataFrame, landing_dir: str) -> DataFrame:
    """Append the rows as landing text files into the current landing generation."""
    lines = landing_lines(df)
    lines.write.mode("append").text(landing_dir)
    return lines


def read_landing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landing text as (file_name, line_no, line); line_no is 1-based within a file.

    A large file may be split across tasks, so numbering cannot rely on one task
    seeing a whole file.  Each task's rows carry ``monotonically_increasing_id``,
    which rises with the row's position inside the task.  A small table of
    (file, task) -> row count and first id, turned into running offsets per file,
    is broadcast back; its size is bounded by the number of input splits.
    """
    from pyspark.sql import Window

    raw = spark.read.text(landing_dir).select(
        F.input_file_name().alias("file_name"), F.col("value").alias("line"),
        F.spark_partition_id().alias("_task"), F.monotonically_increasing_id().alias("_id"))
    spans = raw.groupBy("file_name", "_task").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    before = Window.partitionBy("file_name").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = raw.join(F.broadcast(spans), ["file_name", "_task"])
    line_no = (F.col("_offset") + F.col("_id") - F.col("_first") + 1).cast("int")
    return numbered.select("file_name", line_no.alias("line_no"), "line")


def move_landing_files(spark: SparkSession, landing_dir: str, backup_dir: str, run_date: str) -> None:
    """Move every file directly in the landing folder, empty ones too, to ``<backup_dir>/<run_date>``.

    Names and bytes stay.  A run that broke off is finished by the next one, and moving
    again changes nothing.  If files of one of these names were moved on that date before,
    the new ones go to ``<run_date>-2`` and so on, so none is overwritten.
    """
    fs, folder = fs_and_path(spark, landing_dir)
    names = [s.getPath().getName() for s in fs.listStatus(folder) if s.isFile()] if fs.exists(folder) else []
    target, again = f"{backup_dir}/{run_date}", 1
    while not set(names).isdisjoint(list_children(spark, target)):
        again += 1
        target = f"{backup_dir}/{run_date}-{again}"
    move_files(spark, [(f"{landing_dir}/{n}", f"{target}/{n}") for n in names])


def archive_landing(spark: SparkSession, landed: DataFrame, archive_root: str, run_date: str) -> DataFrame:
    """Write every landed line once into the archive partition ``run_date``.

    Dynamic partition overwrite replaces only that run_date's partition, so a rerun
    with the same date never duplicates lines and other dates stay untouched.
    """
    out = landed.select(F.to_date(F.lit(run_date)).alias("run_date"), "file_name", "line_no", "line")
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_date").parquet(archive_root))
    return spark.read.parquet(archive_root).select("run_date", "file_name", "line_no", "line")
