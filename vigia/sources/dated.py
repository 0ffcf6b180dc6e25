"""A stored table partitioned by date whose content changes all at once.

Every change writes the dates it touches to new folders and then adds one small version file that names the
folder of each date. Readers take the newest version, so they see a change as a whole or not at all, and a
job that dies halfway leaves the table as it was. Folders that no version needs any more can be
listed with :func:`unused_folders`.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigia.sources.fs import list_names, move_new, read_small_text, write_small_text

_NO_DATE = "__HIVE_DEFAULT_PARTITION__"


def _versions(spark: SparkSession, path: str) -> list[str]:
    return sorted(n for n in list_names(spark, f"{path}/_versions") if n.endswith(".json"))


def _current(spark: SparkSession, path: str) -> tuple[int, dict[str, str]]:
    """Number and folders (by date) of the newest version; 0 and none for a table never written."""
    names = _versions(spark, path)
    if not names:
        return 0, {}
    return int(names[-1].split(".")[0]), json.loads(read_small_text(spark, f"{path}/_versions/{names[-1]}"))


def _read(spark: SparkSession, path: str, folders: dict[str, str], schema: T.StructType) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    full = T.StructType([f for f in schema if f.name != "date"] + [T.StructField("change", T.StringType()), T.StructField("date", T.DateType())])
    rows = spark.read.schema(full).option("basePath", path).parquet(
        *[f"{path}/change={folder}/date={date}" for date, folder in folders.items()])
    return rows.select(schema.names)


def read_dated(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The newest version of the table; empty if it was never written."""
    return _read(spark, path, _current(spark, path)[1], schema)


def read_dates(spark: SparkSession, path: str, schema: T.StructType, dates: set[str]) -> DataFrame:
    """Only the rows of the given dates (ISO text, :func:`date_key` of a missing date)."""
    return _read(spark, path, {d: f for d, f in _current(spark, path)[1].items() if d in dates}, schema)


def date_key(date) -> str:
    """How a date is named in the table."""
    return _NO_DATE if date is None else str(date)


def replace_dates(spark: SparkSession, path: str, rows: DataFrame, dates: set[str] | None = None) -> None:
    """Make ``rows`` the whole content of ``dates``, or of the whole table if none are named.

    Fails without a trace if another job has changed the table meanwhile.
    """
    number, folders = _current(spark, path)
    change = uuid.uuid4().hex
    # Adaptive execution splits large dates over several files and puts small ones together.
    rows.hint("rebalance", F.col("date")).write.partitionBy("date").parquet(f"{path}/change={change}")
    written = {n.removeprefix("date="): change for n in list_names(spark, f"{path}/change={change}") if n.startswith("date=")}
    kept = {} if dates is None else {d: f for d, f in folders.items() if d not in dates}
    draft = f"{path}/_versions/_{change}"
    write_small_text(spark, draft, json.dumps(kept | written))
    move_new(spark, draft, f"{path}/_versions/{number + 1:012d}.json")


def unused_folders(spark: SparkSession, path: str, keep: int = 1) -> list[str]:
    """Folders that none of the ``keep`` newest versions reads, for a clean-up job."""
    used = {f"change={f}" for n in _versions(spark, path)[-keep:] for f in json.loads(read_small_text(spark, f"{path}/_versions/{n}")).values()}
    return [f"{path}/{n}" for n in list_names(spark, path) if n.startswith("change=") and n not in used]
