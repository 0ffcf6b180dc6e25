"""Embedding whitening by shifted CholeskyQR.

The centred vectors A are factored into Q R without ever being held in one place. Each pass over the data adds
up the Gram matrix of the rows, and its Cholesky factor turns them towards orthogonal ones by a triangular
solve in the next pass. A small shift keeps the first factors sound for nearly dependent dimensions. The
factors multiply to R, whose singular vectors are the principal components of the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.llm.shared import stored
from vigia.session import ship_python_code
from vigia.sources.tables import read_table


class Whitening(NamedTuple):
    """What whitening needs: the number of vectors it was fitted on, their sums, the components as rows, largest
    variance first, those variances and the sum of all variances."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float


def _matrix(column: pa.Array) -> np.ndarray:
    """A batch of vectors of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _centred(rows: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """Rows minus their mean; whole numbers are subtracted before anything is rounded."""
    return (rows * count - sums) / count


def _solve(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """X with X R = rows for an upper triangular R, column by column."""
    out = np.empty_like(rows)
    for j in range(rows.shape[1]):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


def _summed(parts: DataFrame) -> np.ndarray:
    """The sum of the arrays (``part``) that the tasks return; only the sum reaches the driver."""
    cells = parts.select(F.posexplode("part").alias("cell", "value")).groupBy("cell").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in cells.orderBy("cell").collect()])


def _sums(vectors: DataFrame, kind: str) -> np.ndarray:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array([_matrix(batch.column(0)).sum(axis=0).tolist()])], ["part"])

    return _summed(vectors.mapInArrow(run, f"part array<{kind}>"))


def _gram(vectors: DataFrame, count: int, sums: np.ndarray, factors: list[np.ndarray], projection: np.ndarray | None = None) -> np.ndarray:
    """The Gram matrix of the centred rows after a triangular solve with each factor, or after a projection."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            rows = _centred(_matrix(batch.column(0)), count, sums) if batch.num_rows else np.zeros((0, len(sums)))
            for factor in factors:
                rows = _solve(rows, factor)
            rows = rows if projection is None else rows @ projection
            total = total + rows.T @ rows
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()])], ["part"])

    width = len(sums) if projection is None else projection.shape[1]
    return _summed(vectors.mapInArrow(run, "part array<double>")).reshape(width, width)


def fit_whitening(vectors: DataFrame, most: int = 16, col: str = "vector") -> Whitening:
    """Fit on ``vectors``, which all have one length and finite entries.

    Directions in which the vectors do not differ give no component, so there may be fewer than ``most``:
    none for an empty table, a single vector or equal ones.
    """
    ship_python_code()
    vectors = vectors.select(col)
    kind = vectors.schema[col].dataType.elementType.simpleString()
    count = vectors.count()
    sums = _sums(vectors, "bigint" if kind in ("tinyint", "smallint", "int", "bigint") else "double")
    width = len(sums)
    factors: list[np.ndarray] = []
    for _ in range(2):
        gram = _gram(vectors, count, sums, factors) if count else np.zeros((0, 0))
        if not np.trace(gram) > 0:
            return Whitening(count, sums, np.zeros((0, width)), np.zeros(0), 0.0)
        shift = 11 * (count * width + width * (width + 1)) * np.finfo(float).eps / 2 * np.trace(gram)
        factors.append(np.linalg.cholesky(gram + shift * np.eye(width)).T)
    # What the rows still lack to be orthogonal. Dependent dimensions leave zeros here, which have a root but
    # no Cholesky factor.
    values, turn = np.linalg.eigh(_gram(vectors, count, sums, factors))
    whole = np.sqrt(np.maximum(values, 0))[:, None] * turn.T @ factors[1] @ factors[0]
    _, singular, components = np.linalg.svd(whole)
    variances = singular**2 / count
    kept = min(most, int((variances > variances.sum() * 1e-12).sum()))
    # A component may point either way: its largest entry is made positive.
    components = components[:kept]
    components = components * np.sign(components[np.arange(kept), np.abs(components).argmax(axis=1)])[:, None]
    return Whitening(count, sums, components, variances[:kept], float(variances.sum()))


def identity_error(vectors: DataFrame, model: Whitening, col: str = "vector") -> float:
    """How far the covariance of the whitened ``vectors`` is from the identity, at its largest entry."""
    scaled = (model.components / np.sqrt(model.variances)[:, None]).T
    if not scaled.size:
        return 0.0
    covariance = _gram(vectors.select(col), model.count, model.sums, [], scaled) / model.count
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def whiten(rows: DataFrame, model: Whitening, id_col: str, col: str = "vector") -> DataFrame:
    """The id and ``whitened``, the coordinates along the components, each of variance 1 over the fitted vectors."""
    ship_python_code()
    count, sums = model.count, model.sums
    scaled = (model.components / np.sqrt(model.variances)[:, None]).T

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                out = _centred(_matrix(batch.column(1)), count, sums) @ scaled
                lists = pa.ListArray.from_arrays(np.arange(len(out) + 1, dtype=np.int32) * out.shape[1], out.ravel())
                yield pa.RecordBatch.from_arrays([batch.column(0), lists], [id_col, "whitened"])

    kind = rows.schema[id_col].dataType.simpleString()
    return rows.select(id_col, col).mapInArrow(run, f"`{id_col}` {kind}, whitened array<double>")


def on_grid(vector: Column) -> Column:
    """The vector in whole steps of 1/64 above a million, so that equal rows and sums are exact. Null for a null or
    empty vector and for one with an entry that is null, not finite or too large for a step count."""
    limit = 2.0**50
    sound = (F.size(vector) > 0) & F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < limit))
    return F.when(sound, F.transform(vector, lambda c: F.floor(c.cast("double") * 64) + 1_000_000))


def embedding_whitening(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding along the 16 largest principal components of all different embeddings.

    Embeddings without a usable vector, or of another length than most, are left out.
    """
    steps = read_table(spark, root, "embeddings").select("vec_id", on_grid(F.col("embedding")).alias("vector"))
    steps = stored(steps.filter(F.col("vector").isNotNull()), "vectors-to-whiten")
    lengths = steps.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    steps = steps.filter(F.size("vector") == (lengths["length"] if lengths else 0))
    different = stored(steps.select("vector").distinct(), "different-vectors")
    model = fit_whitening(different)
    # The whitened list and the exact deviation come from the same rows, side by side.
    sums = F.array(*[F.lit(int(s)) for s in model.sums]) if len(model.sums) else F.array().cast("array<bigint>")
    away = F.zip_with("vector", sums, lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(model.count).cast("bigint")), s))
    deviation = F.aggregate(away, F.lit(0).cast("bigint"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    keyed = steps.select(F.struct("vec_id", deviation.alias("deviation")).alias("row"), "vector")
    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances]) if len(
        model.variances) else F.array().cast("array<double>")
    return whiten(keyed, model, "row").select("row.*", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(identity_error(different, model)).alias("identity_error"))
