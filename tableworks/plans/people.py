"""People-record jobs: parse ``name,address,age`` lines and count age bands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableworks.operators.metrics import age_band_counts
from tableworks.session import checkpointed, run_folder
from tableworks.sources.catalog import read_table
from tableworks.sources.files import write_delimited
from tableworks.sources.people import parse_people


def people(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return parse_people(read_table(spark, data_dir, "people_lines", spread=True))


def people_parse_job(spark: SparkSession, data_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Parsed people rows; lines with the wrong field count are written to rejects."""
    rows, rejects = parse_people(read_table(spark, data_dir, "people_lines", spread=True), materialize=True)
    rejects.write.mode("overwrite").parquet(rejects_path or run_folder(spark, "people_rejects"))
    return rows.select("file_name", "line_no", "name", "address", "age")


def people_age_bands_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Per name, record counts in the child, young and old bands (zeros included),
    also written as ``name<TAB>band<TAB>n`` text."""
    rows, _ = people(spark, data_dir)
    bands = checkpointed(age_band_counts(rows, "age", ["name"]).select("name", "band", "n"))
    write_delimited(bands, output or run_folder(spark, "people_age_bands"), sep="\t", mode="overwrite")
    return bands


def people_age_band_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record counts over all people in the three bands: always three rows."""
    rows, _ = people(spark, data_dir)
    return age_band_counts(rows, "age", []).select("band", "n")


# DuckDB statements for the people jobs.
PEOPLE_PARSE_SQL = r"""
WITH split AS (
  SELECT file_name, line_no,
         CASE WHEN body = '' THEN []::VARCHAR[] ELSE string_split(body, ',') END AS f
  FROM (SELECT file_name, line_no,
               regexp_replace(regexp_replace(line, '\r$', ''), ',+$', '') AS body FROM people_lines))
SELECT file_name, line_no, f[1] AS name, f[2] AS address,
       coalesce(CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END, -1) AS age
FROM split WHERE len(f) = 3
"""

PEOPLE_AGE_BANDS_SQL = f"""
WITH p AS ({PEOPLE_PARSE_SQL}),
bands AS (SELECT name,
                 count_if(age BETWEEN 1 AND 17) AS child,
                 count_if(age BETWEEN 18 AND 27) AS young,
                 count_if(NOT (age BETWEEN 1 AND 27)) AS old
          FROM p GROUP BY name)
SELECT name, band, n FROM bands UNPIVOT (n FOR band IN (child, young, old))
"""

PEOPLE_AGE_BAND_TOTALS_SQL = f"""
WITH p AS ({PEOPLE_PARSE_SQL})
SELECT band, n FROM (SELECT count_if(age BETWEEN 1 AND 17) AS child, count_if(age BETWEEN 18 AND 27) AS young,
                            count_if(NOT (age BETWEEN 1 AND 27)) AS old FROM p)
UNPIVOT (n FOR band IN (child, young, old))
"""
