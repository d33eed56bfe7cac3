"""Near-duplicate vectors by a similarity join in grid order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.llm.components import connected_components
from tableworks.session import checkpointed

LEAF_ROWS = 1024
INTERVAL_ROWS = 8192


def principal_axes(vectors: DataFrame, axes: int) -> np.ndarray:
    """The ``axes`` leading principal directions of all ``unit`` vectors, as rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(0))
                x = np.column_stack([np.ones(len(x)), x])
                total = x.T @ x if total is None else total + x.T @ x
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())],
                                             ["cell", "v"])

    cells = dict(vectors.select("unit").mapInArrow(run, "cell int, v double")
                 .groupBy("cell").agg(F.sum("v")).collect())
    width = round(len(cells) ** 0.5)
    gram = np.array([cells[i] for i in range(width * width)]).reshape(width, width)
    mean = gram[0, 1:] / gram[0, 0]
    values, directions = np.linalg.eigh(gram[1:, 1:] / gram[0, 0] - np.outer(mean, mean))
    return directions[:, ::-1][:, :axes].T


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(np.float64)


def _links(left: dict, right: dict, least: float, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of linked rows of two sequence intervals, found recursively and given piece by piece.

    Intervals whose boxes lie further apart than linked vectors can are skipped.
    """
    reach = 2 - 2 * least + 1e-9
    stack = [(0, len(left["unit"]), 0, len(right["unit"]))]
    while stack:
        a, b, c, d = stack.pop()
        if a >= b or c >= d or (same and d <= a):
            continue
        low, high = left["place"][a:b], right["place"][c:d]
        gap = np.maximum(0, np.maximum(low.min(0) - high.max(0), high.min(0) - low.max(0)))
        if (gap ** 2).sum() > reach:
            continue
        if max(b - a, d - c) <= LEAF_ROWS:
            # Single precision decides clear cases, double precision those within a margin.
            cosines = left["short"][a:b] @ right["short"][c:d].T
            i, j = np.nonzero(cosines >= least - 1e-4)
            linked = cosines[i, j] >= least + 1e-4
            i, j = i + a, j + c
            close = np.flatnonzero(~linked)
            for at in range(0, len(close), 1 << 16):
                some = close[at:at + (1 << 16)]
                linked[some] = np.einsum("ij,ij->i", left["unit"][i[some]], right["unit"][j[some]]) >= least
            if same:
                linked &= i < j
            yield i[linked], j[linked]
            continue
        rows = [(a, b)] if b - a <= LEAF_ROWS else [(a, (a + b) // 2), ((a + b) // 2, b)]
        columns = [(c, d)] if d - c <= LEAF_ROWS else [(c, (c + d) // 2), ((c + d) // 2, d)]
        stack += [(*r, *k) for r in rows for k in columns]


def _first_reached(size: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``size`` positions, the first one that the links between ``i`` and ``j`` connect it with."""
    reach, before = np.arange(size), None
    while before is None or (reach != before).any():
        before = reach.copy()
        np.minimum.at(reach, i, before[j])
        np.minimum.at(reach, j, before[i])
    return reach


def _join_interval_pair(rows: pd.DataFrame, axes: np.ndarray, least: float) -> pd.DataFrame:
    """Link counts of one pair of intervals, and for every linked row one row it can reach."""
    same = bool(rows["i"].iloc[0] == rows["j"].iloc[0])
    sides = []
    for side in (0,) if same else (0, 1):
        part = rows[rows["side"] == side]
        if not len(part):
            return pd.DataFrame({"id": [], "n": [], "near": []}).astype("int64")
        cells = np.stack(part["cell"].to_numpy())
        part = part.iloc[np.lexsort((part["id"], *cells.T[::-1]))]
        unit = np.stack(part["unit"].to_numpy())
        unit /= np.linalg.norm(unit, axis=1)[:, None]
        sides.append({"id": part["id"].to_numpy(), "copies": part["copies"].to_numpy(), "unit": unit,
                      "short": unit.astype(np.float32), "place": unit @ axes.T})
    left, right = sides[0], sides[-1]
    ids = left["id"] if same else np.concatenate([left["id"], right["id"]])
    copies = left["copies"] if same else np.concatenate([left["copies"], right["copies"]])
    counts = np.zeros(len(ids), np.int64)
    # Of each piece's links only one per row is kept: a group of near copies has millions.
    kept = [(np.empty(0, int), np.empty(0, int))]
    for i, j in _links(left, right, least, same):
        j = j if same else j + len(left["id"])
        np.add.at(counts, i, copies[j])
        np.add.at(counts, j, copies[i])
        first = _first_reached(len(ids), i, j)
        moved = np.flatnonzero(first != np.arange(len(ids)))
        kept.append((moved, first[moved]))
    reach = _first_reached(len(ids), *(np.concatenate(side) for side in zip(*kept)))
    linked = counts > 0
    return pd.DataFrame({"id": ids[linked], "n": counts[linked], "near": ids[reach[linked]]})


def _pair_tasks(last: int, partitions: int) -> tuple[int, Column]:
    """The number of tasks for all pairs (i, j), i <= j, of intervals up to ``last``, and the task of a pair.

    Each of few pairs has its own task; many are dealt out in turn.  Hashing so few keys would give some
    tasks several times the pairs of others.
    """
    pairs = (last + 1) * (last + 2) // 2
    tasks = pairs if pairs < 8 * partitions else partitions
    return tasks, F.expr(f"CAST((i + CAST(j AS BIGINT) * (j + 1) DIV 2) % {tasks} AS INT)")


def _interval_links(distinct: DataFrame, width: int, total: int, least: float, axes: int, interval_rows: int) -> DataFrame:
    """``id``, ``n`` (links found) and ``near`` (a linked row) from every pair of intervals of vectors of one width."""
    norm = F.expr("sqrt(aggregate(unit, 0D, (s, x) -> s + x * x))")
    units = distinct.withColumn("norm", norm).withColumn("unit", F.expr("transform(unit, x -> x / norm)")).drop("norm")
    directions = principal_axes(units, min(axes, width))
    side = (2 - 2 * least) ** 0.5

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                spots = _matrix(batch.column(0)) @ directions.T
                cells = np.floor(spots / side).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(cells), pa.list_(pa.int64())), pa.array(list(spots), pa.list_(pa.float64())),
                     batch.column(0), *batch.columns[1:]], ["cell", "spot", "unit", "id", "copies"])

    ordered = checkpointed(
        units.select("unit", "id", "copies")
        .mapInArrow(place, "cell array<long>, spot array<double>, unit array<double>, id long, copies long")
        .repartitionByRange(-(-total // interval_rows), "cell", "id").withColumn("i", F.spark_partition_id()))
    # Which pairs of intervals can hold links: compare their boxes on the principal directions.
    spots = [F.col("spot")[k] for k in range(len(directions))]
    boxes = checkpointed(ordered.groupBy("i").agg(F.array(*[F.min(s) for s in spots]).alias("low"),
                                                  F.array(*[F.max(s) for s in spots]).alias("high")))
    # Spark may cut the order into another number of intervals than asked for.
    last = boxes.agg(F.max("i")).first()[0]
    others = boxes.select(F.col("i").alias("j"), F.col("low").alias("low2"), F.col("high").alias("high2"))
    gap = ("aggregate(sequence(0, size(low) - 1), 0D, (s, k) -> s + "
           "power(greatest(0D, low[k] - high2[k], low2[k] - high[k]), 2))")
    pairs = (boxes.withColumn("j", F.explode(F.sequence("i", F.lit(last)))).join(others, "j")
             .where(F.expr(gap) <= 2 - 2 * least + 1e-9).select("i", "j"))
    members = pairs.select("i", "j", F.explode(F.expr(
        "IF(i = j, array(struct(i AS at, 0 AS side)), array(struct(i AS at, 0 AS side), struct(j AS at, 1 AS side)))"
    )).alias("m")).select("i", "j", F.col("m.at").alias("at"), F.col("m.side").alias("side"))
    work = (ordered.withColumnRenamed("i", "at").drop("spot").join(members, "at")
            .select("i", "j", "side", "cell", "unit", "id", "copies"))
    tasks, task = _pair_tasks(last, int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return checkpointed(work.withColumn("task", task).repartitionById(tasks, "task").groupBy("task", "i", "j").applyInPandas(
        lambda rows: _join_interval_pair(rows, directions, least), "id long, n long, near long"))


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.9, axes: int = 6,
                           interval_rows: int = INTERVAL_ROWS) -> DataFrame:
    """Cosine links among all vectors: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    ``vectors`` holds ``vec_id`` and ``embedding`` (an array of numbers).  Vectors of each length are
    joined on their own: sorted by their grid cells on the leading principal directions; the
    order is cut into intervals, pairs of intervals that lie too far apart are dropped,
    and each other pair is joined in its own task by recursive halving.  A task counts
    links and reports one reachable vector per linked vector, never the pairs.  Equal
    vectors are joined as one row with a count, so any number of copies costs one row.

    Vectors that are null, zero, or hold null or non-finite components have no links.  An
    empty table gives no rows.
    """
    given = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("unit"))
    usable = ("size(unit) > 0 AND forall(unit, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
              " AND exists(unit, x -> x <> 0)")
    # Dividing by the largest component keeps squares within range for huge and tiny vectors.
    scale = F.expr("transform(unit, x -> try_divide(x, array_max(transform(unit, y -> abs(y)))))")
    valid = given.where(usable).withColumn("unit", scale)
    distinct = checkpointed(valid.groupBy("unit").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    found = vectors.sparkSession.createDataFrame([], "id long, n long, near long")
    for width, total in distinct.groupBy(F.size("unit")).count().orderBy(F.size("unit")).collect():
        own = distinct.where(F.size("unit") == width)
        found = found.unionByName(_interval_links(own, width, total, least, axes, interval_rows))
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("near").alias("b")))
    classes = (distinct.join(counts, "id", "left").join(components, F.col("id") == F.col("node"), "left")
               .select("unit", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    linked = valid.join(classes, "unit").select("vec_id", "n_links", "component_id")
    rest = given.where(f"NOT coalesce({usable}, false)").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(rest).withColumn("kept", F.expr("vec_id <=> component_id"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.9 or more, whatever their labels."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
