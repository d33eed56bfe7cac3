"""Jobs on the feature-vector table and the stored sparse matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.operators import matrices as mx
from tableworks.operators.ranking import global_row_number
from tableworks.sources.catalog import read_table

WIDTH = 8
DEFAULT_WEIGHTS = (2, 2, 1, 1, 2, 2, 1, 1)


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_rows")


def cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "matrix_cells")


def vector_transform_job(spark: SparkSession, data_dir: str, index: int = 0, start: int = 1, stop: int = 3,
                         c: float = 2.0) -> DataFrame:
    """Element-wise preparation of every feature vector."""
    return mx.transform_vectors(features(spark, data_dir), "row_id", "vec", index, start, stop, c)


def vector_dot_scores_job(spark: SparkSession, data_dir: str, weights=DEFAULT_WEIGHTS) -> DataFrame:
    """Dot product of every feature vector with a weight vector."""
    return mx.dot_scores(features(spark, data_dir), "row_id", "vec", weights)


def matrix_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape, stored-cell count, max, min and sum of each stored matrix."""
    return mx.matrix_summary(cells(spark, data_dir))


def matrix_axis_sums_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column sums of each stored matrix."""
    return mx.axis_sums(cells(spark, data_dir))


def matrix_elementwise_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell-by-cell sum, quotient and equality of matrices a and b."""
    c = cells(spark, data_dir)
    return mx.elementwise(c.where(F.col("matrix_name") == "a"), c.where(F.col("matrix_name") == "b"))


def matrix_multiply_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matrix a times the dense weight matrix."""
    w = read_table(spark, data_dir, "weight_cells", spread=False)
    stats = w.agg(F.count(F.lit(1)).alias("n"), F.max("j").alias("max_k")).first()
    a = cells(spark, data_dir).where(F.col("matrix_name") == "a")
    return mx.multiply(a, w, int(stats["n"]), int(stats["max_k"] if stats["max_k"] is not None else -1))


def matrix_transpose_job(spark: SparkSession, data_dir: str, matrix_name: str = "a") -> DataFrame:
    """The stored cells of one matrix with row and column swapped."""
    return mx.transpose(cells(spark, data_dir).where(F.col("matrix_name") == matrix_name))


def matrix_stack_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matrix b stacked below matrix a, rows renumbered from 0 in ascending order."""
    c = cells(spark, data_dir)
    rows = c.select("matrix_name", "i").distinct().where(F.col("matrix_name").isin("a", "b")) \
        .withColumn("_block", F.when(F.col("matrix_name") == "a", 0).otherwise(1))
    numbered = global_row_number(rows, [F.col("_block").asc(), F.col("i").asc()], "_new", "bigint")
    return c.join(numbered.select("matrix_name", "i", "_new"), ["matrix_name", "i"]) \
        .select((F.col("_new") - 1).cast("bigint").alias("i"), "j", "v")


def matrix_stack_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matrix b to the right of matrix a: its columns follow the last column of a."""
    c = cells(spark, data_dir)
    width = c.where(F.col("matrix_name") == "a").agg(F.coalesce(F.max("j") + 1, F.lit(0)).alias("_width"))
    return (c.where(F.col("matrix_name").isin("a", "b")).crossJoin(F.broadcast(width))
            .select("i", (F.col("j") + F.when(F.col("matrix_name") == "b", F.col("_width")).otherwise(0)).alias("j"), "v"))


def _used_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return mx.valid_vectors(features(spark, data_dir), "vec", WIDTH)


def least_squares_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the least-squares fit of the target on the 8 features, no intercept."""
    rows = _used_vectors(spark, data_dir).where(F.col("target").isNotNull())
    b = mx.least_squares(rows, "vec", "target", WIDTH)
    return spark.createDataFrame([(j, float(v)) for j, v in enumerate(b)], "j int, coefficient double")


def matrix_singular_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 8 singular values of the matrix of feature vectors, largest first."""
    sigma = mx.singular_values(mx.tall_r(_used_vectors(spark, data_dir), "vec", WIDTH)[0])
    return spark.createDataFrame([(k + 1, float(s)) for k, s in enumerate(sigma)], "k int, sigma double")


def matrix_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numerical rank of the matrix of feature vectors."""
    r, n_rows = mx.tall_r(_used_vectors(spark, data_dir), "vec", WIDTH)
    return spark.createDataFrame([(n_rows, WIDTH, mx.numerical_rank(mx.singular_values(r), n_rows, WIDTH))],
                                 "n_rows bigint, n_cols int, rank int")


def vector_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The principal directions of the feature vectors (not centred) with their singular values, largest first."""
    sigma, vectors = mx.components(mx.tall_r(_used_vectors(spark, data_dir), "vec", WIDTH)[0])
    return spark.createDataFrame([(k + 1, float(s), [float(x) for x in v]) for k, (s, v) in enumerate(zip(sigma, vectors))],
                                 "k int, sigma double, component array<double>")


def vector_projection_job(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each feature vector's coordinates along the first ``k`` principal directions."""
    used = _used_vectors(spark, data_dir)
    _, vectors = mx.components(mx.tall_r(used, "vec", WIDTH)[0])
    return used.select("row_id", mx.apply_matrix(F.col("vec"), vectors[:k]).alias("projected"))


def matrix_pseudo_inverse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each feature vector its column of the pseudo-inverse of the matrix they form."""
    return mx.inverse_columns(_used_vectors(spark, data_dir), "row_id", "vec", WIDTH)


def matrix_cross_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matrix a, transposed, times matrix b: the non-zero cells (i, k, v), both factors being large."""
    c = cells(spark, data_dir)
    a, b = (c.where(F.col("matrix_name") == name) for name in ("a", "b"))
    return mx.multiply_blocks(mx.transpose(a), b)


# DuckDB statements (tables as views under their names) of what the
# jobs above return; the test suite compares each job with its statement.

DOT_SCORES_SQL = """
SELECT row_id,
       CASE WHEN len(vec) = 8 THEN vec[1] * 2 + vec[2] * 2 + vec[3] * 1 + vec[4] * 1
                                 + vec[5] * 2 + vec[6] * 2 + vec[7] * 1 + vec[8] * 1 END AS score
FROM feature_rows
"""

MATRIX_SUMMARY_SQL = """
SELECT matrix_name, count(DISTINCT i) AS n_rows, max(j) + 1 AS n_cols, count(*) AS n_stored,
       CASE WHEN count(*) < count(DISTINCT i) * (max(j) + 1) THEN greatest(max(v), 0.0) ELSE max(v) END AS max_v,
       CASE WHEN count(*) < count(DISTINCT i) * (max(j) + 1) THEN least(min(v), 0.0) ELSE min(v) END AS min_v,
       sum(v) AS sum_v
FROM matrix_cells GROUP BY matrix_name
"""

MATRIX_AXIS_SUMS_SQL = """
SELECT matrix_name, 'row' AS axis, i AS idx, sum(v) AS total FROM matrix_cells GROUP BY matrix_name, i
UNION ALL
SELECT c.matrix_name, 'col', c.j, coalesce(s.total, 0.0)
FROM (SELECT matrix_name, unnest(range(0, max(j) + 1)) AS j FROM matrix_cells GROUP BY matrix_name) c
LEFT JOIN (SELECT matrix_name, j, sum(v) AS total FROM matrix_cells GROUP BY matrix_name, j) s
  ON c.matrix_name = s.matrix_name AND c.j = s.j
"""

MATRIX_ELEMENTWISE_SQL = """
WITH a AS (SELECT i, j, v FROM matrix_cells WHERE matrix_name = 'a'),
     b AS (SELECT i, j, v FROM matrix_cells WHERE matrix_name = 'b')
SELECT coalesce(a.i, b.i) AS i, coalesce(a.j, b.j) AS j,
       coalesce(a.v, 0.0) + coalesce(b.v, 0.0) AS sum_v,
       CASE WHEN coalesce(b.v, 0.0) = 0 THEN NULL ELSE coalesce(a.v, 0.0) / b.v END AS quotient,
       coalesce(a.v, 0.0) = coalesce(b.v, 0.0) AS equal
FROM a FULL OUTER JOIN b ON a.i = b.i AND a.j = b.j
"""

MATRIX_MULTIPLY_SQL = """
WITH a AS (SELECT i, j, v FROM matrix_cells WHERE matrix_name = 'a'),
     grid AS (SELECT r.i, k.k FROM (SELECT DISTINCT i FROM a) r,
              (SELECT unnest(range(0, max(j) + 1)) AS k FROM weight_cells) k),
     prod AS (SELECT a.i, w.j AS k, sum(a.v * w.v) AS v FROM a JOIN weight_cells w ON a.j = w.i GROUP BY a.i, w.j)
SELECT grid.i, grid.k, coalesce(prod.v, 0.0) AS v FROM grid LEFT JOIN prod ON grid.i = prod.i AND grid.k = prod.k
"""

MATRIX_CROSS_PRODUCT_SQL = """
SELECT a.j AS i, b.j AS k, sum(a.v * b.v) AS v
FROM matrix_cells a JOIN matrix_cells b ON a.i = b.i AND a.matrix_name = 'a' AND b.matrix_name = 'b'
GROUP BY a.j, b.j HAVING sum(a.v * b.v) <> 0
"""

MATRIX_TRANSPOSE_SQL = "SELECT j AS i, i AS j, v FROM matrix_cells WHERE matrix_name = 'a'"

MATRIX_STACK_SQL = """
WITH rows AS (SELECT matrix_name, i, row_number() OVER (ORDER BY CASE WHEN matrix_name = 'a' THEN 0 ELSE 1 END, i) - 1 AS r
              FROM (SELECT DISTINCT matrix_name, i FROM matrix_cells WHERE matrix_name IN ('a', 'b')))
SELECT rows.r AS i, c.j, c.v FROM matrix_cells c JOIN rows ON c.matrix_name = rows.matrix_name AND c.i = rows.i
"""

MATRIX_STACK_COLUMNS_SQL = """
SELECT i, CAST(j + CASE WHEN matrix_name = 'b' THEN coalesce((SELECT max(j) + 1 FROM matrix_cells WHERE matrix_name = 'a'), 0)
                        ELSE 0 END AS BIGINT) AS j, v
FROM matrix_cells WHERE matrix_name IN ('a', 'b')
"""
