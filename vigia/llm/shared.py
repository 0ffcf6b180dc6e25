"""Helpers shared by the operators of this package."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.session import work_path

#: Lower-case letters, digits and every character outside ASCII make up a normalised word.
NORMAL_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; a null text is empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def normal_words(text: Column) -> Column:
    """The normalised words of a text, in order."""
    return F.regexp_extract_all(ascii_lower(text), F.lit(NORMAL_WORD), F.lit(0))


def bound(df: DataFrame, **values: Column) -> DataFrame:
    """Add columns through a one-row generator, so that later steps read them as plain columns
    instead of repeating the expressions behind them."""
    return df.select("*", F.inline(F.array(F.struct(*[v.alias(k) for k, v in values.items()]))))


def starts(count: Column) -> Column:
    """``[0, count)`` as an array, empty for a count below one."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>"))


def literal_rows(spark: SparkSession, names: Sequence[str], rows: Sequence[Sequence]) -> DataFrame:
    """A small constant table, planned inside the JVM."""
    structs = [F.struct(*[F.lit(v).alias(n) for n, v in zip(names, row, strict=True)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def numbered(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, stored, as ``doc`` with a number of their own, ``row``. Columns of any name fit in ``doc``."""
    return stored(df.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back: later steps neither repeat the
    work behind it nor depend on the executors that did it."""
    path = work_path(df.sparkSession, "llm", name, unique=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
