"""Approximate nearest neighbours by cosine with an adaptive dimension scan.

Vectors are scaled to length one, rotated at random and dealt to lists around centroids. Within a probed
list a query reads the vectors' columns block by block: a rotated vector's partial distance estimates the
whole one, so a hypothesis test drops candidates that are too far with near certainty. Whatever survives
is scored exactly on the original vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigia.llm.shared import stored
from vigia.session import ship_python_code
from vigia.sources.tables import read_table

#: Vectors used to fit the centroids, and the most lists.
SAMPLE, MOST_LISTS = 20_000, 1024
#: Vectors and queries that meet in one group.
GROUP_ROWS, GROUP_QUERIES = 8192, 2048
COLUMNS = 16
#: Standard deviations by which a partial distance must exceed the limit.
DOUBT = 2.1


@dataclass
class Index:
    """Centroids, rotation and how many lists a query probes."""

    centroids: np.ndarray
    rotation: np.ndarray
    probes: int


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)  # no overflow in the squares
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def fit_index(sample: np.ndarray, total: int, k: int, recall: float = 0.97, seed: int = 7) -> Index:
    """Fit lists to a sample of ``total`` vectors and find how many must be probed for ``recall``."""
    rng = np.random.default_rng(seed)
    x = _unit(sample.astype(np.float64))
    lists = int(np.clip(np.sqrt(total) / 2, 1, min(MOST_LISTS, max(1, len(x) // 8))))
    centroids = x[rng.choice(len(x), lists, replace=False)]
    for _ in range(8):
        own = (x @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, x)
        filled = np.linalg.norm(sums, axis=1) > 1e-12
        centroids[filled] = _unit(sums[filled])
    rotation = np.linalg.qr(rng.normal(size=(x.shape[1], x.shape[1])))[0]
    own = (x @ centroids.T).argmax(axis=1)
    asked = rng.choice(len(x), min(300, len(x)), replace=False)
    near = x[asked] @ x.T
    near[np.arange(len(asked)), asked] = -2
    best = np.argsort(-near, axis=1)[:, :k]
    place = np.argsort(np.argsort(-(x[asked] @ centroids.T), axis=1), axis=1)
    needed = np.sort(np.take_along_axis(place, own[best], axis=1).ravel()) + 1
    probes = int(needed[min(len(needed) - 1, int(recall * len(needed)))])
    return Index(centroids, rotation, min(lists, probes + 1))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def scan(vectors: np.ndarray, query: np.ndarray, k: int) -> np.ndarray:
    """Rows of ``vectors`` that may be among the ``k`` nearest to ``query``; both are rotated units."""
    n, dim = vectors.shape
    start = vectors[:max(4 * k, 32)] - query
    limit = np.partition((start ** 2).sum(axis=1), min(k, len(start)) - 1)[min(k, len(start)) - 1] + 1e-6
    alive, part = np.arange(n), np.zeros(n)
    for c in range(0, dim, COLUMNS):
        seen = min(dim, c + COLUMNS)
        part = part + ((vectors[alive, c:seen] - query[c:seen]) ** 2).sum(axis=1)
        slack = 1.0 if seen == dim else (1 + DOUBT / np.sqrt(seen)) ** 2
        keep = part * dim / seen <= limit * slack
        alive, part = alive[keep], part[keep]
    if len(alive) > k:
        alive = alive[part <= np.partition(part, k - 1)[k - 1] + 1e-6]
    return alive


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
            vec_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors of each query: ``query_id``, ``rank``, ``id_col``, ``score`` (cosine).

    Ties go to the smaller id, and a query never finds its own id. Vectors that are null, zero, of another
    length than most, or hold a null or non-finite number take no part, as queries or as candidates. A query
    with fewer than ``k`` candidates gets all of them. Of rows that repeat an id and vector one counts.
    """
    ship_python_code()
    spark = vectors.sparkSession

    def clean(df: DataFrame) -> DataFrame:
        v = F.col(vec_col).cast("array<double>")
        sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.select(F.col(id_col).cast("long").alias("id"), v.alias("v")).filter(
            F.col("id").isNotNull() & F.coalesce(sound, F.lit(False)) & F.exists("v", lambda x: x != 0)).distinct()

    schema = f"query_id long, rank int, `{id_col}` long, score double"
    rows = clean(vectors)
    widths = rows.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), "width").limit(1).collect()
    if not widths:
        return spark.createDataFrame([], schema)
    width, total = widths[0]
    rows = rows.filter(F.size("v") == width)
    asked = clean(queries).filter(F.size("v") == width)
    drawn = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("v").toArrow()
    index = fit_index(_matrix(drawn.column(0)), total, k)
    # Plain arrays: a broadcast object of this package could only be read where the package is installed.
    shared, probed = spark.sparkContext.broadcast((index.centroids, index.rotation)), index.probes

    def deal(probes: int | None):
        def run(batches):
            for batch in batches:
                if batch.num_rows:
                    near = _unit(_matrix(pa.chunked_array([batch.column(1)]))) @ shared.value[0].T
                    n = min(probes or near.shape[1], near.shape[1])
                    lists = np.argsort(-near, axis=1, kind="stable")[:, :n].astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0), batch.column(1), pa.array(lists.tolist(), pa.list_(pa.int32()))], ["id", "v", "lists"])
        return run

    def dealt(df: DataFrame, probes: int | None) -> DataFrame:
        return df.mapInArrow(deal(probes), "id long, v array<double>, lists array<int>").select(
            "id", "v", F.explode("lists").alias("list"))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        out: list[tuple[int, int, float]] = []
        if left.num_rows and right.num_rows:
            ids, exact = left.column("id").to_numpy(), _unit(_matrix(left.column("v")))
            rotated = exact @ shared.value[1]
            for query, q in zip(right.column("id").to_pylist(), _unit(_matrix(right.column("v"))), strict=True):
                near = scan(rotated, q @ shared.value[1], k + 1)
                near = near[ids[near] != query]
                score = (exact[near] * q).sum(axis=1)
                best = np.lexsort((ids[near], -score))[:k]
                out += zip([query] * len(best), ids[near[best]].tolist(), score[best].tolist(), strict=True)
        columns = list(zip(*out, strict=True)) or [(), (), ()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)],
                        names=["query_id", "id", "score"])

    held = stored(dealt(rows, 1), "vector-lists")

    def search(some: DataFrame, probes: int | None) -> DataFrame:
        # A crowded list is cut into groups of vectors and of queries, and every pair of them meets.
        asking = stored(dealt(some, probes), "vector-queries")
        sizes = held.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / GROUP_ROWS).cast("int").alias("parts")).join(
            asking.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / GROUP_QUERIES).cast("int").alias("turns")), "list")
        left = held.join(sizes, "list").select("id", "v", "list", F.pmod(F.xxhash64("id"), "parts").alias("part"),
                                               F.explode(F.sequence(F.lit(1), "turns")).alias("turn"))
        right = asking.join(sizes, "list").select(
            "id", "v", "list", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts").cast("long") - 1)).alias("part"),
            (F.pmod(F.xxhash64("id"), "turns") + 1).cast("int").alias("turn"))
        keys = ["list", "part", "turn"]
        found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
            lambda a, b: compare(a, b), "query_id long, id long, score double")
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    found = stored(search(asked, probed), "neighbours")
    full = found.filter(F.col("rank") == min(k, total)).select(F.col("query_id").alias("id"))
    short = asked.join(full, "id", "left_anti")
    if not short.isEmpty():  # their lists held too few vectors: search all lists
        found = found.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti").unionByName(
            search(short, None))
    return found.select("query_id", "rank", F.col("id").alias(id_col), "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all others."""
    vectors = read_table(spark, root, "embeddings")
    return nearest(vectors, vectors.filter(F.col("vec_id") % 50 == 0))
