"""Find credentials in texts; a random forest removes the false positives.

Everything runs as DataFrame expressions: the trained trees become one SQL
expression, so a scan needs neither Python on the executors nor a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.session import checkpointed

# A bare value that is assigned to a credential name, a long run of key characters that
# holds a digit, or a quoted value that is assigned to a name.  The first look back at a
# single character spares the longer ones at most places.
CANDIDATE = (r"""(?<=[:=\s])(?<=[:=]\s{0,2})(?<=(?i:token|secret|passwd|password|pwd|key|credential|auth|bearer)\W{1,5})"""
             r"""[^\s"'`]{7,}[^\s"'`,;.)\]}]"""
             r"""|(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+={0,2}"""
             r"""|(?<=["'])(?<=[:=]\s{0,2}["'])[^\s"']{8,}+(?=["'])""")
CREDENTIAL_NAMES = r"(?i)(token|secret|passw(or)?d|pwd|api.?key|access.?key|private.?key|credential|auth|bearer)\W*$"
OTHER_NAMES = r"(?i)(commit|sha\d*|md5|hash|digest|checksum|uuid|card|phone|order|isbn|version)\W*$"
PLACEHOLDERS = r"(?i)example|sample|dummy|placeholder|change.?me|your.?(key|token|secret)|x{6,}|0{8,}|(.)\1{7,}"
TRIAL_PATHS = r"(?i)test|example|sample|mock|fixture|docs?\b"
# Ordinary words that may follow a credential name.
PLAIN_WORDS = ("authentication available before between certificate configuration connection correct default different "
               "directory disabled document enabled environment every expired follow function generated important invalid "
               "language machine message missing necessary nothing number optional parameter personal possible private "
               "process provided question received response returned rotated security service session settings standard "
               "string temporary together undefined understand unknown updated variable whatever without").split()
NEIGHBOURHOOD = 60
CLOSE = 16
MASK = "[SECRET]"


def _candidates(text: Column) -> Column:
    """The candidates of a text in order, each with its start (from 0) and the text around it.

    One pass sets a control character on either side of each candidate; one that the text
    itself holds counts as a space.
    """
    border = "\x01"
    marked = F.regexp_replace(F.translate(F.coalesce(text, F.lit("")), border, " "), CANDIDATE, f"{border}$0{border}")
    parts = F.split(marked, border, -1)
    starts = F.aggregate(parts, F.array(F.lit(0)), lambda s, x: F.concat(s, F.array(F.element_at(s, -1) + F.length(x))))
    found = F.struct(parts.alias("parts"), starts.alias("starts"))
    return F.transform(F.array(found), lambda t: F.transform(
        F.filter(F.sequence(F.lit(0), F.size(t["parts"]) - 1), lambda i: i % 2 == 1), lambda i: F.struct(
            F.get(t["parts"], i).alias("value"),
            F.right(F.get(t["parts"], i - 1), F.lit(NEIGHBOURHOOD)).alias("before"),
            F.left(F.get(t["parts"], i + 1), F.lit(NEIGHBOURHOOD)).alias("after"),
            F.get(t["starts"], i).alias("start"))))[0]


def _features(candidate: Column, path: Column, dictionary: str) -> list[Column]:
    """Numbers that tell a credential from other long strings."""
    value, before = candidate["value"], candidate["before"]
    size = F.length(value)
    plain = F.length(F.regexp_replace(F.lower(value), dictionary, ""))
    flags = [before.rlike(CREDENTIAL_NAMES), before.rlike(OTHER_NAMES), before.rlike(r"[:=]\s*[\"']?$"),
             F.concat(F.right(before, F.lit(CLOSE)), value).rlike(PLACEHOLDERS),
             F.coalesce(path, F.lit("")).rlike(TRIAL_PATHS)]
    return [
        size.cast("double"),
        F.regexp_count(value, F.lit("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])")) / size,
        F.regexp_count(value, F.lit("[a-z](?=[A-Z])|[A-Z](?=[a-z])")) / size,
        F.regexp_count(value, F.lit("(?i)[aeiou](?=[b-df-hj-np-tv-z])")) / size,
        F.regexp_count(value, F.lit("[0-9]")) / size,
        1 - plain / size,
        *[f.cast("double") for f in flags],
    ]


def rule_label(candidate: Column) -> Column:
    """1 for a finding that its form and name prove, 0 for one that they refute, else null."""
    value, before = candidate["value"], candidate["before"]
    around = F.concat(F.right(before, F.lit(CLOSE)), value)
    random = value.rlike(r"^[A-Za-z0-9+/_=-]{20,}$") & (F.regexp_count(value, F.lit("[0-9]")) >= 3)
    named = before.rlike(CREDENTIAL_NAMES)
    # Short or digit-free values count as well if a credential name precedes them and they mix kinds of characters.
    mixed = value.rlike(r"^[A-Za-z0-9+/_=!@#$%^&*-]{8,}$") & (
        value.rlike("[A-Za-z]") & value.rlike("[0-9]")
        | (F.regexp_count(value, F.lit("[a-z](?=[A-Z])|[A-Z](?=[a-z])")) >= 4))
    refuted = (value.rlike(r"^[0-9_+/-]+$") | before.rlike(OTHER_NAMES) | around.rlike(PLACEHOLDERS)
               | value.rlike(r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$") | ~value.rlike("[0-9]") & ~(named & mixed))
    return F.when(refuted, 0.0).when(named & (random | mixed), 1.0)


@dataclass(frozen=True)
class SecretModel:
    """``votes`` is the share of trees that take the features ``x.f0``, ``x.f1``, ... for a secret."""

    dictionary: str
    votes: str


def findings(docs: DataFrame, path: str = "source") -> DataFrame:
    """One row per candidate: ``value``, ``before``, ``after``, ``start``, ``path``."""
    where = F.col(path).cast("string") if path in docs.columns else F.lit(None).cast("string")
    return (docs.select(where.alias("path"), F.explode(_candidates(F.col("text"))).alias("c"))
            .select("c.*", "path"))


def _sample_assignments(found: DataFrame, max_rows: int) -> DataFrame:
    """Made-up findings: words of the texts, and random strings, assigned to credential names.

    Texts hold few passwords and few harmless values after such names, so both are derived
    from ``PLAIN_WORDS`` and at most ``max_rows`` words beside the findings.
    """
    word = F.explode(F.regexp_extract_all(F.concat_ws(" ", "before", "after"), F.lit("[A-Za-z]{4,}"), F.lit(0)))
    plain = found.sparkSession.createDataFrame([(w,) for w in PLAIN_WORDS], "word string")
    words = (found.select(word.alias("word")).distinct().orderBy(F.xxhash64("word"), "word").limit(max_rows)
             .unionByName(plain).select("word", F.pmod(F.xxhash64("word"), F.lit(1 << 30)).cast("int").alias("n")))
    names = F.array(*map(F.lit, ["token", "password", "api_key", "secret", "auth", "db_pwd"]))
    name = F.concat(F.get(names, F.col("n") % 6), F.get(F.array(*map(F.lit, [" = ", "=", ": "])), F.floor(F.col("n") / 6).cast("int") % 3))
    key = F.left(F.regexp_replace(F.base64(F.unhex(F.sha2("word", 256))), "[+/=]", ""), 9 + F.col("n") % 30)
    lower = F.lower("word")
    rows = F.array(*[F.struct(value.alias("value"), F.lit(label).alias("label")) for value, label in [
        (F.col("word"), 0.0), (F.concat(lower, F.lit("()")), 0.0), (F.concat(lower, F.lit("_"), lower), 0.0),
        (key, 1.0), (F.translate(key, "0123456789", "aKbLcMdNeP"), 1.0),
        (F.concat(F.initcap("word"), F.col("n") % 10_000, F.get(F.array(*map(F.lit, ["!", "#", ""])), F.col("n") % 3)), 1.0)]])
    return words.select(name.alias("before"), F.explode(rows).alias("r")).select(
        "r.value", "before", F.lit("").alias("after"), F.lit(0).alias("start"), F.lit(None).cast("string").alias("path"), "r.label")


def labelled_findings(docs: DataFrame, max_rows: int = 20_000, max_documents: int = 20_000) -> DataFrame:
    """Findings with a ``label`` from the rules, and made-up values of credential names.

    At most about ``max_documents`` documents are searched and ``max_rows`` findings used, both
    picked by hashes.
    """
    if "doc_id" in docs.columns:
        share = -(-docs.count() // max_documents)
        docs = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(share, 1))) == 0)
    found = checkpointed(findings(docs))
    row = F.struct("value", "before", "after")
    ruled = (found.withColumn("label", rule_label(row)).where("label IS NOT NULL")
             .orderBy(F.xxhash64("value", "before", "after", "start"), "value", "before", "after").limit(max_rows))
    return ruled.unionByName(_sample_assignments(found, max_rows // 20))


def _tree_sql(lines: Iterator[str]) -> str:
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return line.split(":")[1].strip() + "D"
    feature, bound = line[len("If (feature "):-1].split(" <= ")
    low = _tree_sql(lines)
    next(lines)
    return f"IF(x.f{feature} <= {bound}D, {low}, {_tree_sql(lines)})"


def train(labelled: DataFrame, trees: int = 15, depth: int = 5, words: int = 300) -> SecretModel:
    """Fit the forest on labelled findings (``label`` 1 secret, 0 not), as from ``labelled_findings``.

    The dictionary holds the ``words`` commonest words beside the findings.  Without
    findings of both kinds the rule for the name before a value decides.
    """
    labelled = checkpointed(labelled)
    near = F.explode(F.split(F.lower(F.concat_ws(" ", "before", "after")), "[^a-z]+")).alias("word")
    common = (labelled.select(near).where("length(word) BETWEEN 3 AND 20").groupBy("word").count()
              .orderBy(F.desc("count"), "word").limit(words).collect())
    dictionary = "|".join(sorted((r["word"] for r in common), key=lambda w: (-len(w), w))) or "$."
    if labelled.select("label").distinct().count() < 2:
        return SecretModel(dictionary, "x.f6 * (1 - x.f9)")
    row = F.struct("value", "before", "after")
    features = _features(row, F.col("path"), dictionary)
    names = [f"f{i}" for i in range(len(features))]
    table = labelled.select("label", *[f.alias(n) for f, n in zip(features, names)])
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=trees, maxDepth=depth, seed=7)
    model = forest.fit(VectorAssembler(inputCols=names, outputCol="features").transform(table))
    each = []
    for tree in model.trees:
        lines = iter(tree.toDebugString.splitlines()[1:])
        each.append(_tree_sql(lines))
    return SecretModel(dictionary, f"({' + '.join(each)}) / {len(each)}")


def scan(docs: DataFrame, model: SecretModel, path: str = "source", into: str = "secrets") -> DataFrame:
    """Every row of ``docs`` with a column ``into``: the start (from 0), length, hash and votes of each secret.

    A null or empty text has none.  A column of ``docs`` with that name is replaced.
    """
    where = F.col(path).cast("string") if path in docs.columns else F.lit(None).cast("string")
    measured = F.transform(_candidates(F.col("text")), lambda c: F.struct(
        c["start"].alias("start"), F.length(c["value"]).alias("length"), F.sha2(c["value"], 256).alias("sha256"),
        *[f.alias(f"f{i}") for i, f in enumerate(_features(c, where, model.dictionary))]))
    judged = (f"filter(transform(_found, x -> struct(x.start AS start, x.length AS length, x.sha256 AS sha256, "
              f"{model.votes} AS votes)), x -> x.votes > 0.5)")
    return docs.withColumn(into, measured).withColumn(into, F.expr(judged.replace("_found", f"`{into}`")))


def redact(scanned: DataFrame, found: str = "secrets") -> DataFrame:
    """Replace every secret in ``text`` by a mask; drops the column ``found``, keeps all rows and other columns."""
    step = (f"aggregate(`{found}`, struct('' AS done, 1 AS at), (s, x) -> struct("
            f"concat(s.done, substring(text, s.at, x.start + 1 - s.at), '{MASK}') AS done, x.start + x.length + 1 AS at), "
            "s -> concat(s.done, substring(text, s.at)))")
    return scanned.withColumn("text", F.expr(f"IF(size(`{found}`) > 0, {step}, text)")).drop(found)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every secret in the documents: ``doc_id``, ``start``, ``length``, ``sha256``, ``votes``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source")
    found = scan(docs, train(labelled_findings(docs)))
    return found.select("doc_id", F.explode("secrets").alias("s")).select("doc_id", "s.*")
