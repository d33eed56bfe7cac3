"""People records written as ``name,address,age`` text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableworks.session import checkpointed
from tableworks.sources.landing import strict_int

PEOPLE_FIELDS = ["name", "address", "age"]


def parse_people(lines: DataFrame, line_col: str = "line", materialize: bool = False) -> tuple[DataFrame, DataFrame]:
    """``(rows, rejects)`` from lines meant as ``name,address,age``.

    One trailing carriage return is removed, the line is split on every comma and
    trailing empty fields are dropped (as Java's ``String.split`` does).  A line
    with exactly three fields is a row; name and address stay untrimmed and age is
    an INT when the text is an optional minus and digits within range, else -1.
    Every other line is a reject carrying its field count.  With ``materialize``
    the split lines are checkpointed so both outputs share one parse.
    """
    text = F.regexp_replace(F.col(line_col), r"\r\z", "")
    body = F.regexp_replace(text, r",+\z", "")
    fields = F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, ",", -1))
    staged = lines.withColumn("_fields", fields).withColumn("n_fields", F.size("_fields"))
    if materialize:
        staged = checkpointed(staged)
    ok = F.col("n_fields") == len(PEOPLE_FIELDS)
    age = F.coalesce(strict_int(F.get(F.col("_fields"), 2)), F.lit(-1))
    keep = [c for c in lines.columns if c != line_col]
    rows = staged.where(ok).select(*keep, F.get(F.col("_fields"), 0).alias("name"),
                                   F.get(F.col("_fields"), 1).alias("address"), age.alias("age"))
    rejects = staged.where(~ok).select(*keep, F.col(line_col), "n_fields")
    return rows, rejects
