"""Shared DataFrame building blocks: checked broadcast joins, exact top-n per group, one-row documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def join_checked(big: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join without a broadcast hint: adaptive execution measures the materialized size of each
    side and switches to a broadcast join only when that measured size is below
    ``spark.sql.adaptive.autoBroadcastJoinThreshold``; otherwise it stays a sort-merge join. Its
    skewed partitions are split if neither side is an aggregate by the join key; store such a side first."""
    return big.join(small, on=on, how=how)


def top_n_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """Exact ``n`` first rows per group under ``order``, with ``rank_col`` = 1..n.

    Written as ``row_number() <= n``; the optimizer turns it into a partial group limit on the map
    side (``WindowGroupLimit``), so each map task ships at most ``n`` rows per group and a hot group
    never moves all of its rows through one task.
    """
    final = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(final).cast("long"))
    return ranked.filter(F.col(rank_col) <= n)


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """Global top ``n`` (partial top-n per partition, then one merge of at most n rows each)."""
    limited = df.orderBy(*order).limit(n)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("long"))


def nest_sorted(df: DataFrame, fields: Sequence[str], sort_keys: Sequence[tuple[str, bool]]) -> Column:
    """An aggregate that nests a bounded result into one sorted array of structs.

    ``sort_keys`` lists (field, descending) pairs; the array is sorted by them in order.
    """
    key_fields = [F.col(k).alias(f"_k{i}") if not desc else (-F.col(k)).alias(f"_k{i}")
                  for i, (k, desc) in enumerate(sort_keys)]
    packed = F.struct(*key_fields, F.struct(*[F.col(f) for f in fields]).alias("v"))
    return F.transform(F.sort_array(F.collect_list(packed)), lambda s: s["v"])


def one_row(parts: dict[str, DataFrame]) -> DataFrame:
    """Combine one-row frames side by side without a join.

    Each frame is tagged, unioned with the others into one column of structs, and a single global
    aggregation picks each frame's row, so the result is one row with the union of the columns.
    """
    names = list(parts)
    wide = None
    for i, name in enumerate(names):
        part = parts[name]
        cols = [F.lit(None).alias(f"_p{j}") if j != i else F.struct(*part.columns).alias(f"_p{j}")
                for j in range(len(names))]
        tagged = part.select(*cols)
        wide = tagged if wide is None else wide.unionByName(tagged, allowMissingColumns=True)
    assert wide is not None
    agg = wide.agg(*[F.first(f"_p{j}", ignorenulls=True).alias(f"_p{j}") for j in range(len(names))])
    out = []
    for j, name in enumerate(names):
        out.extend(F.col(f"_p{j}")[c].alias(c) for c in parts[name].columns)
    return agg.select(*out)


def explode_present(df: DataFrame, array: Column, alias: str, *keep) -> DataFrame:
    """One row per element of ``array`` (rows with an empty or null array give none).

    Written with ``explode_outer`` plus a null filter above it: a plain ``explode`` lets the
    optimizer infer ``size(array) > 0`` and push that copy of the (regex-heavy) array expression
    down to the scan, where it is evaluated a second time.
    """
    out = df.select(*keep, F.explode_outer(array).alias(alias))
    return out.filter(F.col(alias).isNotNull())
