"""Vector and matrix jobs on distributed tables.

Vectors are row tables ``(id, vec ARRAY<DOUBLE>)``; sparse matrices are cell
tables ``(i, j, v)`` where an absent cell is 0.

* element-wise and per-vector work are projections (no shuffle);
* summaries, axis sums and products are aggregates/joins on cell indices; a
  small dense factor (the weight matrix) is broadcast only below a row bound, and
  two large matrices are multiplied block by block;
* least squares, singular values and vectors, rank and pseudo-inverse use a tall-skinny QR: every partition
  reduces its rows to an n x n triangular factor with NumPy inside
  ``mapInPandas``; the driver stacks those few factors and finishes with one
  small QR/SVD.  This avoids squaring the condition number as the normal
  equations (X^T X) would.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dense factors with at most this many cells are broadcast to every task.
MAX_BROADCAST_CELLS = 10_000_000


def transform_vectors(df: DataFrame, id_col: str, vec_col: str, index: int = 0, start: int = 1,
                      stop: int = 3, c: float = 2.0) -> DataFrame:
    """Pick, slice (0-based inclusive), add a scalar, round half up, ceil, floor,
    sign and absolute value; NULL elements stay NULL in place.

    From 2**52 on every double is whole: such elements, infinite ones and NaN stay as
    they are, since Spark's rounding functions return a BIGINT.
    """
    v = F.col(vec_col)

    def whole(fn):
        return lambda x: F.when(F.abs(x) < 2.0 ** 52, fn(x).cast("double")).otherwise(x)

    def each(fn) -> Column:
        return F.transform(v, lambda x: fn(x).cast("double"))

    return df.select(
        id_col,
        F.get(v, index).alias("element"),
        F.slice(v, start + 1, stop - start + 1).alias("sliced"),
        each(lambda x: x + F.lit(c)).alias("plus_c"),
        each(whole(lambda x: F.floor(x + F.lit(0.5)))).alias("rounded"),
        each(whole(F.ceil)).alias("ceiled"),
        each(whole(F.floor)).alias("floored"),
        each(F.signum).alias("sign"),
        each(F.abs).alias("absolute"))


def dot_scores(df: DataFrame, id_col: str, vec_col: str, weights: Sequence[float]) -> DataFrame:
    """score = sum_k vec[k] * w[k]; NULL for a NULL vector, a NULL element or a
    length other than len(weights).  Unrolled, so it stays in generated code."""
    v = F.col(vec_col)
    total = None
    for k, w in enumerate(weights):
        term = F.get(v, k) * F.lit(float(w))
        total = term if total is None else total + term
    return df.select(id_col, F.when(F.size(v) == len(weights), total).alias("score"))


def matrix_summary(cells: DataFrame) -> DataFrame:
    """Per matrix: n_rows (distinct stored i), n_cols (largest j + 1), n_stored,
    and max, min and sum over all cells with absent ones counting as 0."""
    s = cells.groupBy("matrix_name").agg(
        F.countDistinct("i").alias("n_rows"), (F.max("j") + 1).alias("n_cols"),
        F.count(F.lit(1)).alias("n_stored"), F.max("v").alias("_max"), F.min("v").alias("_min"),
        F.sum("v").alias("sum_v"))
    has_absent = F.col("n_stored") < F.col("n_rows") * F.col("n_cols")
    return s.select(
        "matrix_name", F.col("n_rows").cast("bigint"), F.col("n_cols").cast("bigint"),
        F.col("n_stored").cast("bigint"),
        F.when(has_absent, F.greatest("_max", F.lit(0.0))).otherwise(F.col("_max")).alias("max_v"),
        F.when(has_absent, F.least("_min", F.lit(0.0))).otherwise(F.col("_min")).alias("min_v"),
        "sum_v")


def axis_sums(cells: DataFrame) -> DataFrame:
    """Row sums of stored rows and column sums of columns 0..max j (0 if empty)."""
    rows = cells.groupBy("matrix_name", "i").agg(F.sum("v").alias("total")) \
        .select("matrix_name", F.lit("row").alias("axis"), F.col("i").alias("idx"), "total")
    col_sums = cells.groupBy("matrix_name", "j").agg(F.sum("v").alias("total"))
    all_cols = cells.groupBy("matrix_name").agg(F.max("j").alias("_max_j")) \
        .select("matrix_name", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_max_j"))).alias("j"))
    cols = all_cols.join(col_sums, ["matrix_name", "j"], "left") \
        .select("matrix_name", F.lit("col").alias("axis"), F.col("j").alias("idx"),
                F.coalesce("total", F.lit(0.0)).alias("total"))
    return rows.unionByName(cols)


def elementwise(a: DataFrame, b: DataFrame) -> DataFrame:
    """(i, j, sum_v, quotient, equal) for every cell stored in a or b; absent = 0,
    quotient NULL where b is 0."""
    joined = a.select("i", "j", F.col("v").alias("_a")).join(
        b.select("i", "j", F.col("v").alias("_b")), ["i", "j"], "full_outer")
    av, bv = F.coalesce("_a", F.lit(0.0)), F.coalesce("_b", F.lit(0.0))
    return joined.select("i", "j", (av + bv).alias("sum_v"),
                         F.when(bv != 0, F.try_divide(av, bv)).alias("quotient"), (av == bv).alias("equal"))


def multiply(a: DataFrame, w: DataFrame, w_cells: int, max_k: int) -> DataFrame:
    """C = A x W for every stored row i of A and every column k in 0..max_k.

    A factor W of at most ``MAX_BROADCAST_CELLS`` cells is broadcast and joined on the inner
    index (A is never shuffled then); a larger one is multiplied block by block.  Missing
    (i, k) products are filled with 0 by generating each row's k range, not by a cross join.
    """
    if w_cells <= MAX_BROADCAST_CELLS:
        # W is stored as cells (i, j, v): its i is A's inner index j, its j the output column k.
        factor = F.broadcast(w).select(F.col("i").alias("j"), F.col("j").alias("k"), F.col("v").alias("_w"))
        prods = a.select("i", "j", F.col("v").alias("_a")).join(factor, "j")
        sums = prods.groupBy("i", "k").agg(F.sum(F.col("_a") * F.col("_w")).alias("v"))
    else:
        sums = multiply_blocks(a, w)
    k_range = F.sequence(F.lit(0).cast("bigint"), F.lit(max_k).cast("bigint"))
    grid = a.select("i").distinct().select("i", F.explode(k_range).alias("k"))
    return grid.join(sums, ["i", "k"], "left").select("i", "k", F.coalesce("v", F.lit(0.0)).alias("v"))


def _blocks(cells: DataFrame, side: str, block: int) -> DataFrame:
    """The cells packed into square blocks: ``inner`` and ``outer`` block numbers and the cells of each."""
    outer, inner = ("i", "j") if side == "left" else ("j", "i")
    part = F.struct((F.col(outer) % block).cast("int").alias("o"), (F.col(inner) % block).cast("int").alias("n"), "v")
    return (cells.groupBy(F.floor(F.col(inner) / block).alias("inner"), F.floor(F.col(outer) / block).alias("outer"))
            .agg(F.collect_list(part).alias(side)))


def _groups(cells: DataFrame, side: str, block: int, group_blocks: int) -> DataFrame:
    """Per ``inner`` block number, how many groups its blocks are dealt into (``n_left`` or ``n_right``)."""
    outer, inner = ("i", "j") if side == "left" else ("j", "i")
    enough = F.ceil(F.count("*") / (block * group_blocks))
    return (cells.groupBy(F.floor(F.col(inner) / block).alias("inner"))
            .agg(F.least(enough, F.floor(F.max(outer) / block) + 1).alias(f"n_{side}")))


def multiply_blocks(a: DataFrame, b: DataFrame, block: int = 256, group_blocks: int = 64,
                    upper: bool = False) -> DataFrame:
    """The non-zero cells (i, k, v) of A x B, for two matrices of any size given as cells (i, j, v).

    Blocks of ``block`` rows and columns meet on their common inner block number.  The blocks
    of A with one inner number are dealt into groups, and so are those of B; every pair of groups
    is one key of the join.  A group has about ``group_blocks`` blocks of one cell per row, or fewer
    and fuller ones, so that no task makes all products of an inner number with many cells.  A block
    is sent once per group of the other side, which is once where cells are few.

    With ``upper`` only the cells with i <= k are computed: the others of a symmetric product repeat them.
    """
    def dense(cells: pa.ListScalar) -> np.ndarray:
        o, n, v = (cells.values.field(k).to_numpy(zero_copy_only=False) for k in range(3))
        full = np.zeros((block, block))
        np.add.at(full, (o, n), v)
        return full

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, k, left, right in zip(*batch.columns):
                product = dense(left) @ dense(right).T
                o, n = np.nonzero(product)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(o + i.as_py() * block), pa.array(n + k.as_py() * block), pa.array(product[o, n])], ["i", "k", "v"])

    def copies(count: str, name: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(count) - 1)).alias(name)

    n_left, n_right = (_groups(m, side, block, group_blocks).hint("shuffle_hash") for m, side in ((a, "left"), (b, "right")))
    dealt = n_left.join(n_right, "inner").hint("shuffle_hash")
    left = _blocks(a, "left", block).join(dealt, "inner").select(
        "inner", F.col("outer").alias("i"), "left", (F.col("outer") % F.col("n_left")).alias("p"), copies("n_right", "q"))
    right = _blocks(b, "right", block).join(dealt, "inner").select(
        "inner", F.col("outer").alias("k"), "right", (F.col("outer") % F.col("n_right")).alias("q"), copies("n_left", "p"))
    # The work of a block does not show in its bytes: a given number of partitions keeps Spark from merging them.
    parts = int(a.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = (side.repartition(parts, "inner", "p", "q") for side in (left, right))
    wanted = "i <= k" if upper else "true"
    return (left.hint("merge").join(right, ["inner", "p", "q"]).where(wanted).select("i", "k", "left", "right")
            .mapInArrow(products, "i long, k long, v double").where(wanted)
            .groupBy("i", "k").agg(F.sum("v").alias("v")).where("v <> 0"))


def transpose(cells: DataFrame) -> DataFrame:
    return cells.select(F.col("j").alias("i"), F.col("i").alias("j"), "v")


# ---- tall-skinny QR ---------------------------------------------------------------


def _local_r(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    r, n = None, 0
    for pdf in batches:
        if pdf.empty:
            continue
        block = np.vstack(pdf["row"].to_numpy())
        n += int(pdf["n"].sum())
        r = np.linalg.qr(block if r is None else np.vstack([r, block]), mode="r")
    if r is not None:
        yield pd.DataFrame({"row": list(r), "n": [n] + [0] * (len(r) - 1)})


# Tasks whose factors the driver combines.
LAST_REDUCERS = 8


def tall_r(rows: DataFrame, row_col: str, width: int) -> tuple[np.ndarray, int]:
    """The R factor of the tall matrix whose rows are ``row_col`` (each of ``width``), and its number of rows.

    Each task reduces its rows to at most ``width`` rows and a few tasks reduce those
    again, so what reaches the driver does not grow with the table.
    """
    reduced = "row array<double>, n long"
    partial = (rows.select(F.col(row_col).alias("row"), F.lit(1).cast("long").alias("n")).mapInPandas(_local_r, reduced)
               .repartition(LAST_REDUCERS).mapInPandas(_local_r, reduced)).collect()
    r = np.zeros((width, width))
    if partial:
        found = np.linalg.qr(np.array([p["row"] for p in partial], dtype=float), mode="r")
        r[:len(found)] = found
    return r, sum(p["n"] for p in partial)


def singular_values(r: np.ndarray) -> np.ndarray:
    return np.linalg.svd(r, compute_uv=False)


def numerical_rank(sigma: np.ndarray, n_rows: int, n_cols: int) -> int:
    if sigma.size == 0 or sigma[0] == 0:
        return 0
    tol = sigma[0] * max(n_rows, n_cols) * 2.0 ** -52
    return int((sigma > tol).sum())


def components(r: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Singular values, largest first, and their right singular vectors as rows.

    In each vector the element with the greatest absolute value, the first of several, is positive.
    """
    _, sigma, vectors = np.linalg.svd(r)
    largest = vectors[np.arange(len(vectors)), np.argmax(np.abs(vectors), axis=1)]
    return sigma, vectors * np.where(largest < 0, -1.0, 1.0)[:, None]


def apply_matrix(vec: Column, matrix: np.ndarray) -> Column:
    """The product of a small matrix and the array ``vec``, as an unrolled expression."""
    return F.array(*[sum((F.get(vec, j) * float(m) for j, m in enumerate(row)), F.lit(0.0)) for row in matrix])


def inverse_columns(rows: DataFrame, id_col: str, vec_col: str, width: int) -> DataFrame:
    """(id, inverse): each row's column of the pseudo-inverse of the matrix that the rows form.

    Along every direction that counts for the rank a row's coordinate is divided by the
    square of the singular value; the other directions are 0.
    """
    r, n_rows = tall_r(rows, vec_col, width)
    sigma, vectors = components(r)
    rank = numerical_rank(sigma, n_rows, width)
    scaled = apply_matrix(F.col(vec_col), vectors[:rank] / sigma[:rank, None] ** 2)
    return (rows.select(id_col, scaled.alias("_scaled"))
            .select(id_col, apply_matrix(F.col("_scaled"), vectors[:rank].T).alias("inverse")))


def least_squares(rows: DataFrame, vec_col: str, target_col: str, width: int) -> np.ndarray:
    """b minimising |X b - y|, and of several such b the shortest, from the QR of [X | y]: R b = (Q^T y)."""
    augmented = rows.select(F.concat(F.col(vec_col), F.array(F.col(target_col).cast("double"))).alias("_row"))
    r, n_rows = tall_r(augmented, "_row", width + 1)
    left, sigma, right = np.linalg.svd(r[:width, :width])
    rank = numerical_rank(sigma, n_rows, width)
    return right[:rank].T @ ((left[:, :rank].T @ r[:width, width]) / sigma[:rank])


def valid_vectors(df: DataFrame, vec_col: str, width: int) -> DataFrame:
    """Rows whose vector has exactly ``width`` elements and no NULL element."""
    v = F.col(vec_col)
    return df.where(v.isNotNull() & (F.size(v) == width) & F.forall(v, lambda x: x.isNotNull()))


# ---- rearrangements ---------------------------------------------------------------


def pick(cells: DataFrame, i: int | None = None, j: int | None = None) -> DataFrame:
    """One cell (both indices), one row (``i``) or one column (``j``) of a cell table."""
    cond = F.lit(True)
    if i is not None:
        cond = cond & (F.col("i") == i)
    if j is not None:
        cond = cond & (F.col("j") == j)
    return cells.where(cond)


def reshape(cells: DataFrame, n_rows: int, new_rows: int) -> DataFrame:
    """Column-major reshape of an ``n_rows``-row matrix to ``new_rows`` rows.

    A cell's column-major position is ``j * n_rows + i``; the new indices come
    from that position, so this is a projection with no shuffle.
    """
    pos = F.col("j") * F.lit(n_rows) + F.col("i")
    return cells.select((pos % F.lit(new_rows)).alias("i"), F.floor(pos / F.lit(new_rows)).cast("bigint").alias("j"), "v")


def flatten(cells: DataFrame, n_rows: int) -> DataFrame:
    """Column-major flattening to a vector table (k, v)."""
    return cells.select((F.col("j") * F.lit(n_rows) + F.col("i")).alias("k"), "v")
