"""Keep what the streams have stored small: lifetimes, list lengths and one table in place of many batches.

A maintenance job may run while the streams write. It puts what is left of the settled batches into a new folder and
then names that folder in a small version file. Readers take the folder and the batches after it, so they see each record
once, before and after. Nothing is written over; :func:`superseded_batches` lists what a clean-up may delete.
"""

from __future__ import annotations

import datetime as dt
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.operators.common import top_n_per_group
from vigia.sources.fs import list_names
from vigia.streaming import jobs as J


class Kept(NamedTuple):
    """What stays of an output: rows younger than ``seconds``, or the ``newest`` ones (of each ``group``). ``time`` says
    when a row happened, as SQL, and ``fresh`` names the column with its latest moment, if there is one. With ``ends``, rows that end later than now don't count yet."""

    time: str
    seconds: int | None = None
    newest: int | None = None
    group: str | None = None
    fresh: str | None = None
    ends: bool = False


RULES = {
    "rates_per_second": Kept("second_start", seconds=400, fresh="latest"),
    "throughput_per_minute": Kept("minute_start", seconds=120, fresh="latest"),
    "sliding_trends": Kept("window_end", newest=12, ends=True),
    "burst_alerts": Kept("timestamp_millis(window_end)", newest=50, ends=True),
    "sla_alerts": Kept("timestamp", newest=50),
    "live_feed": Kept("processed_at", newest=100),
    "recent_by_topic": Kept("timestamp", newest=20, group="topic"),
}
#: Partial counts that the streams add up on read, by their keys. All of them stay, in one row for each key.
COUNTS = {
    "running_totals": [], "volume_by_provenance": ["dimension", "value"], "topic_counts": ["topic"], "trend_counts": ["bucket"], "burst_counts": ["w"],
}
#: State that goes from batch to batch: only the newest one counts.
STATES = ("trend_state", "burst_state", "latency_state", "recent_bursts", "recent_sla_alerts", *(f"served_{kind}" for kind in J.LIFETIMES))
#: The newest batches are left alone: a stream may write them again after a failure.
UNSETTLED = 1


def kept_rows(rows: DataFrame, rule: Kept, as_of: dt.datetime) -> DataFrame:
    """The rows of an output that are still wanted at ``as_of``."""
    now, time = F.lit(as_of), F.expr(rule.time)
    if rule.ends:
        rows = rows.filter(time <= now)
    if rule.seconds is not None:
        fresh = F.col(rule.fresh) if rule.fresh in rows.columns else time
        rows = rows.filter(fresh > now - F.make_dt_interval(secs=F.lit(rule.seconds)))
    if rule.newest is None:
        return rows
    if rule.group is None:
        return rows.orderBy(time.desc()).limit(rule.newest)
    return top_n_per_group(rows, [rule.group], [time.desc()], rule.newest, "_nth").drop("_nth")


def _summed(rows: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in keys]
    return rows.groupBy(*keys).agg(*[F.sum(c).cast(rows.schema[c].dataType).alias(c) for c in values])


def expire(spark: SparkSession, sinks: J.Sinks, as_of: dt.datetime, unsettled: int = UNSETTLED) -> list[str]:
    """Trim every output below ``sinks`` and put its settled batches together; returns the names of those found.

    A second run with the same ``as_of`` keeps the same rows.
    """
    found = []
    for name in [*RULES, *COUNTS]:
        path = sinks.table(name)
        batches = sorted(int(n.removeprefix("batch=")) for n in list_names(spark, path) if n.startswith("batch="))
        settled = batches[: len(batches) - unsettled]
        rows = J.read_batches(spark, path)
        if rows is None:
            continue
        found.append(name)
        if settled:
            rows = rows.filter(F.col("batch") <= settled[-1]).drop("batch")
            left = kept_rows(rows, RULES[name], as_of) if name in RULES else _summed(rows, COUNTS[name])
            folder = f"{path}_compacted/{uuid.uuid4().hex}"
            left.withColumn("batch", F.lit(settled[-1]).cast("long")).write.parquet(folder)
            J.name_compacted(spark, path, folder, settled[-1])
    return found


def superseded_batches(spark: SparkSession, path: str) -> list[str]:
    """Batch folders and earlier compacted folders of a table that no reader needs any more."""
    folder, upto = J.compacted(spark, path)
    if path.rsplit("/", 1)[-1] in STATES:
        upto = max((int(n.removeprefix("batch=")) for n in list_names(spark, path) if n.startswith("batch=")), default=0) - 1 - UNSETTLED
    old = [f"{path}/{n}" for n in list_names(spark, path) if n.startswith("batch=") and int(n.removeprefix("batch=")) <= upto]
    return old + [f"{path}_compacted/{n}" for n in list_names(spark, f"{path}_compacted") if not n.startswith("_") and not (folder or "").endswith(n)]


def contents(spark: SparkSession, sinks: J.Sinks) -> DataFrame:
    """Rows, earliest and latest time of each output that holds any."""
    parts = None
    for name, rule in RULES.items():
        rows = J.read_batches(spark, sinks.table(name))
        if rows is not None:
            part = rows.agg(F.count(F.lit(1)).alias("kept"), F.min(F.expr(rule.time)).alias("oldest"), F.max(F.expr(rule.time)).alias("newest")).select(
                F.lit(name).alias("output"), "*").filter("kept > 0")
            parts = part if parts is None else parts.union(part)
    return parts
