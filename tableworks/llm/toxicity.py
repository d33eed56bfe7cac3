"""Toxicity severity by cumulative-link ordinal regression on the words of a text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.session import checkpointed

_WORD = re.compile(r"[^\W\d_]{3,}")
STEM = 6


def text_features(text: str | None) -> set[str]:
    """The distinct lower-case words of a text, and the stems of its longer words."""
    words = set(_WORD.findall((text or "").lower()))
    return words | {w[:STEM] + "*" for w in words if len(w) > STEM}


@dataclass(frozen=True)
class SeverityModel:
    """One weight per feature, shared by all grades, and one ascending threshold per grade above 0."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def reach(self, text: str | None) -> np.ndarray:
        """The chances that the text's grade is at least 1, 2, ...; a text without words has no evidence."""
        weights = self.weights
        score = sum(weights[f] for f in text_features(text) if f in weights)
        return 1 / (1 + np.exp(np.clip(np.array(self.thresholds) - score, -60, 60)))


def fit_ordinal(rows: list[list[int]], grades: np.ndarray, features: int,
                ridge: float = 0.05, steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds that maximize the cumulative-link likelihood, with a ridge penalty.

    ``rows`` lists the features present in each text.  The chance of grade ``k`` or
    more is the logistic function of the summed weights less threshold ``k``.
    """
    top = max(int(grades.max(initial=0)), 1)
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    columns = np.concatenate([np.asarray(r, int) for r in rows]) if len(owner) else np.empty(0, int)
    values = np.zeros(features + top)
    values[features] = 2.0
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    each = np.arange(len(rows))
    for step in range(1, steps + 1):
        gaps = np.exp(values[features + 1:])
        thresholds = values[features] + np.concatenate([[0.0], np.cumsum(gaps)])
        score = np.bincount(owner, values[columns], len(rows))
        reach = 1 / (1 + np.exp(np.clip(thresholds - score[:, None], -60, 60)))
        reach = np.column_stack([np.ones(len(rows)), reach, np.zeros(len(rows))])
        here, above = reach[each, grades], reach[each, grades + 1]
        chance = np.maximum(here - above, 1e-12)
        slope = np.zeros((len(rows), top + 2))
        slope[each, grades] -= here * (1 - here) / chance
        slope[each, grades + 1] += above * (1 - above) / chance
        by_threshold = slope[:, 1:-1].sum(0)
        gradient = np.concatenate([
            np.bincount(columns, (1 - here - above)[owner], features) - ridge * values[:features],
            [by_threshold.sum()], np.cumsum(by_threshold[::-1])[::-1][1:] * gaps])
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient ** 2
        values += 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return values[:features], values[features] + np.concatenate([[0.0], np.cumsum(np.exp(values[features + 1:]))])


def train(labelled: DataFrame, max_rows: int = 20_000, max_features: int = 4_000, grades: int = 3) -> SeverityModel:
    """Fit severity grades 0 to ``grades`` from texts labelled toxic or not.

    ``labelled`` holds ``doc_id``, ``text`` and ``toxic`` (0, 1 or null; null rows are
    left out).  At most ``max_rows`` rows are used, picked by a hash of the id.  The
    ``max_features`` features that tell the labels apart best are kept.  Labels give no
    degree, so a toxic text is graded by how many features typical of toxic texts it
    holds, in ``grades`` steps of about equal frequency.  Without toxic rows every text
    is predicted harmless.
    """
    sample = checkpointed(labelled.where("toxic IN (0, 1)").select("doc_id", "text", "toxic")
                          .orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(max_rows)
                          .repartition(labelled.sparkSession.sparkContext.defaultParallelism))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [list(text_features(t.as_py())) for t in batch.column(0)]
            toxic = np.repeat(batch.column(1).to_numpy(), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays([pa.array(chain.from_iterable(found), pa.string()), pa.array(toxic)],
                                             ["feature", "toxic"])

    rows, toxic_rows = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not toxic_rows or toxic_rows == rows:
        return SeverityModel({}, (60.0 if not toxic_rows else -60.0,))
    share = toxic_rows / rows
    excess = F.col("hits") - F.col("n") * share
    counted = (sample.select("text", F.col("toxic").cast("int")).mapInArrow(spell, "feature string, toxic int")
               .groupBy("feature").agg(F.count("*").alias("n"), F.sum("toxic").alias("hits"))
               .where("n > 1").withColumn("weight", excess * F.abs(excess) / (F.col("n") * share * (1 - share)))
               .where("abs(weight) > 20")  # two texts alone prove nothing
               .orderBy(F.desc(F.abs("weight")), "feature").limit(max_features).collect())
    names = {r["feature"]: k for k, r in enumerate(counted)}
    typical = np.array([r["weight"] > 0 for r in counted], bool)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(names[f] for f in text_features(t.as_py()) if f in names) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32())), batch.column(1)], ["found", "toxic"])

    data = (sample.select("text", F.col("toxic").cast("int")).mapInArrow(index, "found array<int>, toxic int")
            .collect())
    found, toxic = [r["found"] for r in data], np.array([r["toxic"] for r in data])
    marks = np.array([typical[f].sum() for f in found])
    steps = np.unique(np.quantile(marks[toxic == 1], np.arange(1, grades) / grades))
    severity = np.where(toxic == 1, 1 + np.searchsorted(steps, marks, side="left"), 0)
    severity = np.unique(severity, return_inverse=True)[1]
    weights, thresholds = fit_ordinal(found, severity, len(names))
    return SeverityModel({f: float(weights[k]) for f, k in names.items()}, tuple(map(float, thresholds)))


def score(docs: DataFrame, model: SeverityModel, into: tuple[str, str] = ("severity", "toxic")) -> DataFrame:
    """Every row of ``docs`` with two columns: the expected grade, and whether grade 1 or more is likely.

    Null and empty texts get the severity of a text without evidence.  Columns of
    ``docs`` with the names ``into`` are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("struct<severity double, toxic boolean>")
    def grade(texts):
        import pandas as pd

        chances = [shared.value.reach(t) for t in texts]
        return pd.DataFrame({"severity": [float(c.sum()) for c in chances], "toxic": [bool(c[0] >= 0.5) for c in chances]})

    graded = docs.withColumn(into[0], grade(F.col("text")))
    return graded.withColumns({into[1]: F.col(into[0])["toxic"], into[0]: F.col(into[0])["severity"]})


def labelled_documents(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> DataFrame:
    """At most ``max_rows`` labelled documents; so few ids are broadcast to the scan of the texts."""
    chosen = (labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity of every document: ``doc_id``, ``severity``, ``toxic``, from a model fitted on the labels table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train(labelled_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
    return score(docs.select("doc_id", "text"), model).select("doc_id", "severity", "toxic")
