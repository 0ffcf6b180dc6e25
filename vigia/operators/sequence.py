"""Ordered-sequence operators that stay distributed: global positions and bounded look-back frames.

A rolling statistic over "the last N events" is usually written as a window with no partition, which
funnels every row through one task. Here the rows get a global position from a range-partitioned
sort, are cut into fixed-size buckets of positions, and each bucket receives a copy of the N-1 rows
before it (a halo). Any frame of at most N rows then lies inside one bucket, so the per-bucket work is
bounded and runs in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigia.operators.common import join_checked
from vigia.session import reliable_checkpoint


def with_position(df: DataFrame, order: Sequence[Column], pos_col: str = "_pos") -> DataFrame:
    """Add the 1-based position of each row in ``order`` (ties broken by the sort as it falls).

    The sorted rows are checkpointed with their partition index and in-partition id, then shifted by
    the row counts of the earlier partitions (one row per partition, so the offsets are tiny).
    """
    ordered = df.orderBy(*order)
    tagged = reliable_checkpoint(ordered.select(
        "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid")))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(pos_col, local + F.col("_off") + 1)
            .drop("_pid", "_mid", "_off"))


def with_halo(df: DataFrame, halo: int, bucket_rows: int, pos_col: str = "_pos") -> DataFrame:
    """Assign ``_bucket`` = (pos - 1) div bucket_rows and add, flagged ``_halo``, a copy of the last
    ``halo`` rows of each bucket to the next one."""
    if halo > bucket_rows:
        raise ValueError("halo must not exceed bucket_rows")
    zero_based = F.col(pos_col) - 1
    bucket = F.floor(zero_based / bucket_rows).cast("long")
    own = df.withColumn("_bucket", bucket).withColumn("_halo", F.lit(False))
    if halo == 0:
        return own
    tail = df.filter(F.pmod(zero_based, F.lit(bucket_rows)) >= bucket_rows - halo)
    copies = tail.withColumn("_bucket", bucket + 1).withColumn("_halo", F.lit(True))
    return own.unionByName(copies)


def bucket_prefix(df: DataFrame, value: Column, name: str) -> DataFrame:
    """Per ``_bucket``: the sum of ``value`` over all earlier buckets (own rows only).

    Returns (``_bucket``, ``name``); one row per bucket.
    """
    per = df.filter(~F.col("_halo")).groupBy("_bucket").agg(F.sum(value).alias("_s"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return per.select("_bucket", F.coalesce(F.sum("_s").over(before), F.lit(0)).cast("long").alias(name))


def attach_bucket_values(df: DataFrame, per_bucket: DataFrame) -> DataFrame:
    """Join one-row-per-bucket values onto the rows (broadcast after a size check)."""
    return join_checked(df, per_bucket, on="_bucket", how="left")
