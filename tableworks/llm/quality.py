"""Text quality by a linear model whose inputs are weighted like those of naive Bayes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import fsum

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.session import checkpointed

GRAMS = 2
# Digits, capitals and all other letters are alike in a shape; white space and signs stay.
_KINDS = bytes(48 if 48 <= c < 58 else 65 if 65 <= c < 91 else 97 if 97 <= c < 123 or c > 127 else 32 if 9 <= c < 14 else c
               for c in range(256))


def text_features(text: str | None) -> set[bytes]:
    """The distinct lower-case words of a text and the runs of up to ``GRAMS`` word shapes in it.

    The shape of a word has one character for each run of capitals, of other letters, of
    digits or of one sign.  A word that repeats the one before it has the shape ``=``.
    """
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    kinds = np.frombuffer(data.translate(_KINDS), np.uint8)
    shapes = kinds[np.diff(kinds, prepend=0) != 0].tobytes().split()
    shapes = [b"=" if w == before else s for s, w, before in zip(shapes, words, [b"", *words])]
    found = set((text or "").lower().encode("utf-8", "replace").split())
    for n in range(1, GRAMS + 1):
        found.update(b" ".join(gram) + b" " for gram in set(zip(*(shapes[k:] for k in range(n)))))
    return found


def fit_hinge(rows: list[np.ndarray], values: list[np.ndarray], signs: np.ndarray, features: int,
              penalty: float = 1.0, passes: int = 30, seed: int = 7) -> np.ndarray:
    """Weights that minimize half their squares plus ``penalty`` times the hinge loss, by dual coordinate descent.

    ``rows`` lists the features of each text, ``values`` their values, ``signs`` is 1 or -1.  Each step
    solves the dual problem for one text alone, within its bounds 0 and ``penalty``.
    """
    weights, dual = np.zeros(features), np.zeros(len(rows))
    squares = np.array([v @ v for v in values])
    rng = np.random.default_rng(seed)
    for _ in range(passes):
        largest = 0.0
        for k in rng.permutation(len(rows)):
            if squares[k]:
                at, x = rows[k], values[k]
                step = min(max(dual[k] - (signs[k] * (weights[at] @ x) - 1) / squares[k], 0.0), penalty) - dual[k]
                if step:
                    dual[k] += step
                    weights[at] += step * signs[k] * x
                    largest = max(largest, abs(step))
        if largest < 1e-3 * penalty:
            break
    return weights


def fit_chance(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic function that turns margins into the chance of label 1."""
    # Targets short of 0 and 1 keep the slope finite where the margins separate the labels.
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x, line = np.column_stack([margins, np.ones(len(margins))]), np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        spread = x * np.maximum(chance * (1 - chance), 1e-6)[:, None]
        line += np.linalg.solve(spread.T @ x + 1e-6 * np.eye(2), x.T @ (target - chance))
    return float(line[0]), float(line[1])


@dataclass(frozen=True)
class QualityModel:
    """Log-count ratio and weighted ratio of each feature, and the line from a margin to log odds."""

    ratios: dict[bytes, tuple[float, float]]
    bias: float
    slope: float
    offset: float

    def chance(self, text: str | None) -> float:
        """The chance that a text is labelled 1; a text without known features has only the bias."""
        found = [self.ratios[f] for f in text_features(text) if f in self.ratios]
        length = fsum(r * r for r, _ in found) ** 0.5 or 1.0
        margin = self.bias + fsum(w for _, w in found) / length
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -60, 60))))


def train(labelled: DataFrame, max_features: int = 30_000, least_texts: int = 5) -> QualityModel:
    """Fit the model on ``text`` and ``label`` (1 good, 0 bad), as from ``labelled_documents``.

    The ``max_features`` commonest features that ``least_texts`` texts or more hold are used.  A text is the
    vector of the log-count ratios of its features, scaled to length 1.  A fifth of the
    texts, picked by a hash, fit no weights but only the step from margins to chances.
    With texts of one label only, that label is certain.
    """
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(text_features(t.as_py())) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.string())), *batch.columns[1:]],
                                             ["features", "label", "apart"])

    apart = F.pmod(F.xxhash64("text"), F.lit(5)) == 0
    texts = checkpointed(labelled.select("text", F.col("label").cast("int"), apart.alias("apart"))
                         .mapInArrow(spell, "features array<string>, label int, apart boolean"))
    labels = {r["label"] for r in texts.select("label").distinct().collect()}
    if labels != {0, 1}:
        return QualityModel({}, 0.0, 0.0, -60.0 if labels == {0} else 60.0)
    counted = (texts.where("NOT apart").select("label", F.explode("features").alias("feature")).groupBy("feature")
               .agg(F.count("*").alias("n"), F.sum("label").alias("good")).where(F.col("n") >= least_texts)
               .orderBy(F.desc("n"), "feature").limit(max_features).collect())
    names = {r["feature"].encode(): k for k, r in enumerate(counted)}
    good = np.array([r["good"] for r in counted], float) + 1
    bad = np.array([r["n"] - r["good"] for r in counted], float) + 1
    ratios = np.log(good / good.sum()) - np.log(bad / bad.sum())

    known = {f.decode(): k for f, k in names.items()}

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[known[f] for f in fs if f in known] for fs in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32())), *batch.columns[1:]],
                                             ["found", "label", "apart"])

    data = texts.mapInArrow(index, "found array<int>, label int, apart boolean").toArrow()
    rows = [np.append(np.asarray(f, int), len(names)) for f in data.column("found").to_pylist()]
    label, kept_apart = data.column("label").to_numpy() == 1, data.column("apart").to_numpy()
    inputs = np.append(ratios, 1.0)
    values = []
    for row in rows:
        x = inputs[row]
        x[:-1] /= np.linalg.norm(x[:-1]) or 1.0
        values.append(x)
    used = np.flatnonzero(~kept_apart)
    weights = fit_hinge([rows[k] for k in used], [values[k] for k in used], np.where(label[used], 1, -1), len(inputs))
    judged = np.flatnonzero(kept_apart) if len(set(label[kept_apart])) == 2 else used
    margins = np.array([weights[rows[k]] @ values[k] for k in judged])
    slope, offset = fit_chance(margins, label[judged])
    return QualityModel({f: (float(ratios[k]), float(ratios[k] * weights[k])) for f, k in names.items()},
                        float(weights[-1]), slope, offset)


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, ``score`` (the chance that a text is good) and ``predicted`` (1 from a score of 0.7 on) of every row.

    Whole texts are scored and nothing else is looked at.  Null, empty and blank texts get
    the score of a text without evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chances = [shared.value.chance(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(chances, pa.float64())], ["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, score double").withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for judging the model: a quarter of all, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def labelled_documents(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> DataFrame:
    """``text`` and ``label`` of at most ``max_rows`` documents with a quality label that are not held out."""
    chosen = (labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").where(~held_out(F.col("doc_id")))
              .select("doc_id", F.col("quality").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: ``doc_id``, ``held_out``, ``score``, ``predicted``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train(labelled_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
    return score(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
