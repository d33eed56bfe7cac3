"""Tables in stores that a connector reaches: any format name that the session offers, with its options."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


class CopyIncomplete(RuntimeError):
    """The target does not hold as many rows as the source."""


@dataclass(frozen=True)
class Store:
    """A table as its connector names it: a ``path``, or a table among the ``options`` (``dbtable`` for JDBC)."""
    format: str
    path: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.format(self.format).options(**self.options).load(self.path)

    def replace(self, rows: DataFrame) -> None:
        """Write ``rows`` in place of what the table held."""
        rows.write.format(self.format).options(**self.options).mode("overwrite").save(self.path)


def copy_table(spark: SparkSession, source: Store, target: Store) -> DataFrame:
    """Replace the target table by the source table and return it as read back.

    Raises ``CopyIncomplete`` when the row counts differ afterwards.
    """
    rows = source.read(spark)
    target.replace(rows)
    copied = target.read(spark).select(*rows.columns)
    expected, found = rows.count(), copied.count()
    if expected != found:
        raise CopyIncomplete(f"the source holds {expected} rows, the target {found}")
    return copied
