"""SimHash near-duplicate detection by the generalised pigeonhole principle.

A document's fingerprint is the majority vote over its shingles' 64-bit hashes. The bits are grouped
into partitions, correlated bits together, and each partition gets its own distance threshold. If the
thresholds add up to (limit - partitions + 1), two fingerprints within the limit must agree within the
threshold in at least one partition, so probing the partitions finds every pair. Dynamic programming
over estimated candidate counts picks the cheapest thresholds for the number of fingerprints at hand.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.llm.shared import numbered, stored
from vigia.operators.reports import connected_components
from vigia.session import ship_python_code
from vigia.sources.tables import read_table

BITS = 64
#: Fingerprints under one probe key that are compared pair by pair; larger groups take another way.
PAIRWISE = 64


def fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """Bits set in over half the hashes of the text's word shingles; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    first = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], seed) for a, b in
                          zip(first[:n].tolist(), ends[-n:].tolist(), strict=True)), dtype=np.uint64, count=n)
    votes = np.zeros(BITS, dtype=np.int64)
    for i in range(0, n, 100_000):
        bits = np.unpackbits(hashes[i:i + 100_000].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        votes += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``fp``, the fingerprint as a signed long, for every row; null texts are empty."""
    ship_python_code()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.cast(batch.column(1), pa.binary())
            fps = np.fromiter((fingerprint(t.as_py() or b"", shingle) for t in texts), dtype=np.uint64,
                              count=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps.view(np.int64))], [id_col, "fp"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, fp long")


def bit_moments(distinct: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints and, for each pair of bits, how many have both set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros((BITS, BITS))
        for batch in batches:
            raw = np.asarray(batch.column(0)).astype(">i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(raw, axis=1).astype(np.float32)
            n, total = n + len(bits), total + bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([total.ravel().tolist()])], ["n", "both"])

    cells = distinct.select("fp").mapInArrow(run, "n long, both array<double>")
    cells = cells.select("n", F.posexplode("both").alias("cell", "both")).groupBy("cell").agg(
        F.sum("n").alias("n"), F.sum("both").alias("both")).orderBy("cell").collect()
    if not cells:
        return 0, np.zeros((BITS, BITS))
    return cells[0]["n"], np.array([c["both"] for c in cells]).reshape(BITS, BITS)


def group_bits(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into ``parts`` groups of even size, each grown from the bit correlated most
    with those already in it."""
    p = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    tied = np.abs((both / max(n, 1) - np.outer(p, p)) / np.outer(spread, spread))
    left, groups = set(range(BITS)), []
    for i in range(parts):
        group = [min(left)]
        left.remove(group[0])
        while len(group) < BITS * (i + 1) // parts - BITS * i // parts:
            best = max(left, key=lambda b: (tied[b, group].sum(), -b))
            group.append(best)
            left.remove(best)
        groups.append(sorted(group))
    return groups


def _cost(n: int, both: np.ndarray, bits: list[int], threshold: int) -> float:
    """Probes and expected candidates of one partition at a threshold (-1: not probed)."""
    if threshold < 0:
        return 0.0
    p = np.diag(both)[bits] / max(n, 1)
    ways = np.zeros(threshold + 1)  # chance that two fingerprints differ in exactly i of the bits
    ways[0] = 1.0
    for q in 2 * p * (1 - p):
        ways[1:] = ways[1:] * (1 - q) + ways[:-1] * q
        ways[0] *= 1 - q
    probes = sum(math.comb(len(bits), i) for i in range(threshold + 1))
    return n * probes + n * (n - 1) / 2 * ways.sum()


def plan_partitions(n: int, both: np.ndarray, limit: int) -> list[tuple[list[int], int]]:
    """The cheapest (bits, threshold) partitions for finding all pairs within ``limit`` bits."""
    best: tuple[float, list[tuple[list[int], int]]] = (math.inf, [])
    for parts in range(1, limit + 2):
        groups = group_bits(n, both, parts)
        # reachable[total] = cheapest thresholds of the groups so far that add up to total
        reachable: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for bits in groups:
            step: dict[int, tuple[float, list[int]]] = {}
            for total, (cost, chosen) in reachable.items():
                for t in range(-1, limit + 1):
                    new = (cost + _cost(n, both, bits, t), [*chosen, t])
                    if total + t not in step or new < step[total + t]:
                        step[total + t] = new
            reachable = step
        cost, chosen = reachable[limit - parts + 1]
        best = min(best, (cost, list(zip(groups, chosen, strict=True))), key=lambda x: x[0])
    return [(bits, t) for bits, t in best[1] if t >= 0]


def _mask(bits: list[int] | tuple[int, ...]) -> int:
    """The signed long with these bits set (0 is the highest)."""
    value = sum(1 << (BITS - 1 - b) for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _flips(bits: list[int], most: int) -> list[int]:
    """Masks of up to ``most`` of the bits."""
    return [_mask(c) for i in range(most + 1) for c in combinations(bits, i)]


def _flipped(value: Column, masks: list[int]) -> Column:
    return F.transform(F.array(*map(F.lit, masks)), lambda m: value.bitwiseXOR(m))


def links(distinct: DataFrame, limit: int) -> DataFrame:
    """Links ``a < b`` between different fingerprints that join the same groups as all pairs within
    ``limit`` bits do."""
    n, both = bit_moments(distinct)
    found = crowded = None
    for bits, threshold in plan_partitions(n, both, limit):
        whole = F.lit(_mask(bits))
        held = distinct.select("fp", F.col("fp").bitwiseAND(whole).alias("key"))
        # Stored step by step: one plan over all partitions would need much of the driver's memory.
        sizes = stored(held.groupBy("key").agg(F.count(F.lit(1)).alias("size")), "probe-keys")
        held = held.join(sizes, "key")
        probes = distinct.select("fp", F.explode(_flipped(F.col("fp").bitwiseAND(whole), _flips(bits, threshold))).alias("key"))
        pairs = probes.select(F.col("fp").alias("a"), "key").join(
            held.filter(F.col("size") <= PAIRWISE).select(F.col("fp").alias("b"), "key"), "key").filter(
            (F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= limit)).select("a", "b")
        pairs = stored(pairs, "near-fingerprints")
        crowd = stored(probes.join(sizes.filter(F.col("size") > PAIRWISE), "key", "left_semi").select("fp").distinct(), "crowded-fingerprints")
        crowded = crowd if crowded is None else crowded.union(crowd)
        found = pairs if found is None else found.union(pairs)
    return found.union(_crowded_links(crowded.distinct(), limit)).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _crowded_links(crowded: DataFrame, limit: int) -> DataFrame:
    """Links for fingerprints that share a probe key with very many others.

    Two fingerprints within an even ``limit`` are both within half of it of some value between them,
    and all fingerprints near that value are within ``limit`` of each other: each is linked to the
    smallest. No group is compared pair by pair, and none has more members than a value has neighbours.
    """
    near = crowded.select("fp", F.explode(_flipped(F.col("fp"), _flips([*range(BITS)], limit // 2))).alias("middle"))
    smallest = near.groupBy("middle").agg(F.min("fp").alias("a"), F.count(F.lit(1)).alias("size")).filter("size > 1")
    return near.join(smallest, "middle").filter(F.col("fp") != F.col("a")).select("a", F.col("fp").alias("b"))


def near_copies(docs: DataFrame, shingle: int = 3, limit: int = 2, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Groups of near copies: id, ``fp`` and ``component``, the smallest id linked to it.

    Documents are linked when their fingerprints differ in at most ``limit`` (an even number of) bits.
    Null and empty texts share fingerprint 0. Rows that share an id each keep their own fingerprint and
    belong to the group of that fingerprint.
    """
    if limit % 2:
        raise ValueError("limit must be even")
    prints = stored(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    groups = stored(prints.groupBy("fp").agg(F.min(id_col).alias("first")), "distinct-fingerprints")
    joined = connected_components(links(groups, limit), "a", "b")
    groups = groups.join(joined.withColumnRenamed("id", "fp"), "fp", "left").withColumn(
        "group", F.coalesce("component", "fp")).select("fp", "first", "group")
    labels = groups.groupBy("group").agg(F.min("first").alias("component"))
    named = groups.join(labels, "group").select("fp", "component")
    return prints.join(named, "fp").select(id_col, "fp", "component")


def one_per_group(docs: DataFrame, shingle: int = 3, limit: int = 2, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest id.

    Each row counts by its own text: different texts under one id all stay, and a row without an id gives way
    only to a near copy that has one or stands before it.
    """
    rows = numbered(docs, "rows-to-group")
    own = F.col("doc")[id_col]
    order = F.struct(own.isNull().alias("missing"), own.alias("id"), "row")
    groups = near_copies(rows.select(order.alias("key"), F.col("doc")[text_col].alias("text")), shingle, limit, "key", "text")
    kept = groups.filter(F.col("key.row") == F.col("component.row")).select("key.row")
    return rows.join(kept, "row", "left_semi").select("doc.*")


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    found = near_copies(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))
