"""Prepare a document corpus for training: filter, deduplicate, decontaminate, redact and pack.

Each stage takes ``(spark, docs, data_dir)`` and works on all rows that the stage before
it kept.  ``docs`` has the columns of the documents table; so has what every stage but
the last returns.  ``data_dir`` holds the side tables (labels, benchmark).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.llm import decontamination, packing, secrets, simhash, toxicity
from tableworks.llm.tokens import tokenizer_path
from tableworks.session import run_folder


def _free_name(docs: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as no column of ``docs`` has."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not toxic, by a severity model fitted on the labels of these documents."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = toxicity.train(toxicity.labelled_documents(docs, labels))
    severity, toxic = _free_name(docs, "severity"), _free_name(docs, "toxic")
    return toxicity.score(docs, model, (severity, toxic)).where(~F.col(toxic)).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near-duplicates the document with the smallest id.

    Different texts that share an id stay unless they are near-duplicates; rows without an id all stay.
    """
    return simhash.keep_one(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no text of the benchmark."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    leaks = _free_name(docs, "leaks")
    return decontamination.find_leaks(docs, benchmark, into=leaks).where(F.size(leaks) == 0).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with every secret in their texts masked and ``n_chars`` counted anew."""
    found = _free_name(docs, "secrets")
    masked = secrets.redact(secrets.scan(docs, secrets.train(secrets.labelled_findings(docs)), into=found), found)
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of 4,096 token ids: one row per piece of a document, with its ids."""
    return packing.pack(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written to the shared folder and read again."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, data_dir)
