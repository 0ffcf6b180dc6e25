"""Serving queries: the dashboard's figures computed from the monitor tables at a given instant.

``as_of`` / ``now`` replace the wall clock, so every figure is reproducible. Results are small
(one row, a few dozen buckets, a few alerts); the inputs are filtered to the time range they need
before any aggregation, and nothing unbounded is collected.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.functions.numeric import div_round, scaled
from vigia.operators import monitor as M
from vigia.operators.common import one_row, top_n_per_group
from vigia.session import reliable_checkpoint
from vigia.sources.topics import json_value

SERIES = ("total", "hate", "terruco", "discrim", "political")


def _ts(value: dt.datetime) -> Column:
    return F.lit(value).cast("timestamp")


def _newest_latencies(posts: DataFrame, last: int) -> DataFrame:
    """The newest ``last`` latencies in one row: their number, sum, sorted values and newest event."""
    event = ("broker_ts", "kafka_partition", "kafka_offset")
    recent = posts.select(*event, "latency_us").orderBy(*[F.col(c).desc() for c in event]).limit(last)
    return recent.agg(
        F.count(F.lit(1)).alias("_w"), F.sum("latency_us").alias("_sum"),
        F.sort_array(F.collect_list("latency_us")).alias("_sorted"),
        F.max_by(F.struct("latency_us", "broker_ts"), F.struct(*event)).alias("_newest"))


def _latency_figures(violations: Column, sla_ms: int, small: int) -> dict[str, Column]:
    """Mean, p95 and violations before the newest event, from a :func:`_newest_latencies` row."""
    w, cur = F.col("_w"), F.col("_newest.latency_us")
    k = F.call_function("div", w * 95, F.lit(100))
    p95_us = F.when(w <= small, cur).otherwise(F.get(F.col("_sorted"), k.cast("int")))
    return {
        "avg_latency_ms": scaled(div_round(F.col("_sum"), w * 10), 100),
        "p95_latency_ms": scaled(div_round(p95_us, 10), 100),
        "sla_violations": violations - F.when(cur > F.lit(sla_ms * 1000), 1).otherwise(0),
    }


def kpi_snapshot(flagged_posts: DataFrame, as_of: dt.datetime, last: int = 1000,
                 sla_ms: int = 2000, small: int = 20, latency_ttl_s: int = 60,
                 trend_ttl_s: int = 120) -> DataFrame:
    """Dashboard headline figures at ``as_of``.

    Counters and rates over posts processed up to ``as_of``; the latency snapshot of the last event
    at or before ``as_of`` (if newer than the latency expiry), computed from the newest ``last``
    events plus one violation count instead of a running frame; and the newest trend window
    still alive.
    """
    upto = flagged_posts.filter(F.col("processed_at") <= _ts(as_of))
    n = F.count(F.lit(1))
    counters = upto.agg(
        n.alias("total_processed"),
        F.count_if(F.col("is_hate_speech")).alias("hate_count"),
        F.count_if(F.col("is_terruco")).alias("terruco_count"),
        F.count_if(F.col("is_discrimination")).alias("discrimination_count"),
        F.count_if(F.col("latency_us") > F.lit(sla_ms * 1000)).alias("_violations"),
    )
    doc = one_row({"c": counters, "l": _newest_latencies(upto, last)})
    latency = _latency_figures(F.col("_violations"), sla_ms, small)
    alive = F.col("_newest.broker_ts") > _ts(as_of - dt.timedelta(seconds=latency_ttl_s))
    total = F.col("total_processed")
    snap = doc.select(
        "total_processed", "hate_count", "terruco_count", "discrimination_count",
        scaled(div_round(F.col("hate_count") * 10000, F.greatest(total, F.lit(1))), 100).alias("hate_rate"),
        scaled(div_round(F.col("terruco_count") * 10000, F.greatest(total, F.lit(1))), 100).alias(
            "terruco_rate"),
        *[F.when(alive, value).otherwise(0).cast("long" if name == "sla_violations" else "double").alias(name)
          for name, value in latency.items()],
    )
    lo = as_of - dt.timedelta(seconds=trend_ttl_s + 60)
    window_posts = flagged_posts.filter((F.col("processed_at") >= _ts(lo))
                                        & (F.col("processed_at") <= _ts(as_of)))
    trends = M.sliding_trends(window_posts).filter(
        (F.col("window_end") <= _ts(as_of))
        & (F.col("window_end") > _ts(as_of - dt.timedelta(seconds=trend_ttl_s))))
    fields = ["window_end", "window_seconds", "hate_count", "terruco_count",
              "discrimination_count", "political_count", "total"]
    latest = trends.agg(F.max_by(F.struct(*fields), F.col("window_end")).alias("window_trends"))
    return one_row({"s": snap, "t": latest})


def timeline_layout(window: int) -> tuple[int, int, int]:
    """(clamped window, bucket size, bucket count): about forty points per window."""
    w = max(10, min(int(window), 300))
    b = max(1, round(w / 40))
    return w, b, w // b


def timeline_span(now: int, window: int = 60) -> tuple[dt.datetime, dt.datetime]:
    """First instant of the timeline and the first one after it."""
    _, b, n = timeline_layout(window)
    start = dt.datetime.fromtimestamp(now - n * b - 1, dt.timezone.utc)
    return start, start + dt.timedelta(seconds=n * b)


def timeline_sums(rates: DataFrame, now: int, window: int = 60) -> DataFrame:
    """Integer sums per bucket of the per-second rates: ``i, t`` and one column per series."""
    w, b, n = timeline_layout(window)
    start = now - n * b - 1
    sec = F.unix_seconds(F.col("second_start"))
    inside = rates.filter((sec >= start) & (sec < start + n * b))
    sums = inside.groupBy(F.call_function("div", sec - start, F.lit(b)).alias("i")).agg(
        *[F.sum(s).cast("long").alias(s) for s in SERIES])
    spine = rates.sparkSession.range(n).select(F.col("id").alias("i"))
    # The spine has at most 300 rows (the clamped window).
    filled = F.broadcast(spine).join(sums, "i", "left")
    return filled.select(
        "i", (F.lit(start) + (F.col("i") + 1) * b).cast("long").alias("t"),
        *[F.coalesce(F.col(s), F.lit(0)).cast("long").alias(s) for s in SERIES])


def timeline(rates: DataFrame, now: int, window: int = 60) -> DataFrame:
    """Zero-filled per-second rates of the last ``window`` seconds, one row per bucket."""
    _, b, _ = timeline_layout(window)
    sums = timeline_sums(rates, now, window)
    return sums.select("t", *[scaled(div_round(F.col(s) * 10, b), 10).alias(s) for s in SERIES])


def timeline_trend(rates: DataFrame, now: int, window: int = 60) -> DataFrame:
    """Current rate and second-half versus first-half change (percent) of each timeline series."""
    w, b, n = timeline_layout(window)
    sums = timeline_sums(rates, now, window)
    half = n // 2
    recent_from = max(n - 3, 0)
    aggs = []
    for s in SERIES:
        aggs.append(F.sum(F.when(F.col("i") < half, F.col(s)).otherwise(0)).alias(f"{s}_first"))
        aggs.append(F.sum(F.when(F.col("i") >= half, F.col(s)).otherwise(0)).alias(f"{s}_second"))
    tenths = div_round(F.col("total") * 10, b)
    aggs.append(F.sum(F.when(F.col("i") >= recent_from, tenths).otherwise(0)).alias("_recent"))
    agg = sums.agg(*aggs)
    m = max(min(n, 3), 1)
    current = div_round(F.col("_recent"), 10 * m)
    rows = []
    for s in SERIES:
        first, second = F.col(f"{s}_first"), F.col(f"{s}_second")
        trend = F.when(first == 0, F.when(second > 0, F.lit(100.0)).otherwise(F.lit(0.0))).otherwise(
            scaled(div_round((second - first) * 1000, first), 10))
        rows.append(F.struct(F.lit(s).alias("series"), trend.alias("trend")))
    return agg.select(F.explode(F.array(*rows)).alias("r"), current.alias("current")).select(
        "r.series", "r.trend", F.col("current").cast("long").alias("current"),
        F.lit(w).cast("long").alias("window"), F.lit(b).cast("long").alias("bucket"))


def recent_alerts(bursts: DataFrame, sla: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest burst alerts and the ``n`` newest SLA alerts, rank 1 = newest."""
    b = bursts.select(F.lit("BURST_DETECTED").alias("alert_type"),
                      F.col("detected_at").alias("alert_time"),
                      F.col("total_toxic").cast("long").alias("total_toxic"),
                      F.lit(None).cast("double").alias("latency_ms"),
                      F.lit(None).cast("string").alias("post_id"))
    s = sla.select(F.lit("SLA_VIOLATION").alias("alert_type"), F.col("timestamp").alias("alert_time"),
                   F.lit(None).cast("long").alias("total_toxic"), "latency_ms", "post_id")
    both = b.unionByName(s)
    ranked = top_n_per_group(both, ["alert_type"], [F.col("alert_time").desc()], n)
    return ranked.select("alert_type", "rank", "alert_time", "total_toxic", "latency_ms", "post_id")


def report_digest(historical: DataFrame | None, keywords: DataFrame | None,
                  graph: DataFrame | None, parties: DataFrame | None,
                  users: DataFrame | None) -> DataFrame:
    """Compact digest of the five report documents; a missing report gives null fields."""
    present = [d for d in (historical, keywords, graph, parties, users) if d is not None]
    if not present:
        raise ValueError("report_digest needs at least one report")
    spark = present[0].sparkSession
    parts: dict[str, DataFrame] = {}
    parts["n"] = spark.range(1).select(F.lit(len(present)).cast("long").alias("reports_ran"))
    if historical is not None:
        parts["h"] = historical.select(
            F.col("total_records"), F.col("hate_speech_total").alias("hate_total"),
            F.col("terruco_total"),
            F.round(F.col("avg_toxicity_global"), 3).alias("avg_toxicity"), "by_source")
    if keywords is not None:
        parts["k"] = keywords.select("hate_docs", F.slice("top_hate_keywords", 1, 18).alias("keywords"))
    if graph is not None:
        parts["g"] = graph.select(
            F.size("nodes").cast("long").alias("n_nodes"), F.size("edges").cast("long").alias("n_edges"),
            F.slice("edges", 1, 8).alias("top_edges"))
    if parties is not None:
        parts["p"] = parties.select("total_mentions", "parties")
    if users is not None:
        parts["u"] = users.select(
            F.col("total_users_analyzed").alias("total_users"),
            F.transform(F.slice("high_risk_users", 1, 10), lambda u: F.struct(
                u["author"].alias("author"), u["risk_score"].alias("risk_score"),
                u["risk_rank"].alias("risk_rank"))).alias("top_risky"))
    doc = one_row(parts)
    columns = {
        "reports_ran": "bigint", "total_records": "bigint", "hate_total": "bigint",
        "terruco_total": "bigint", "avg_toxicity": "double",
        "by_source": "array<struct<source:string,total:bigint,hate_count:bigint,avg_toxicity:double>>",
        "hate_docs": "bigint", "keywords": "array<struct<word:string,count:bigint>>",
        "n_nodes": "bigint", "n_edges": "bigint",
        "top_edges": "array<struct<word1:string,word2:string,count:bigint>>",
        "total_mentions": "bigint",
        "parties": ("array<struct<party:string,total_mentions:bigint,positive:bigint,negative:bigint,"
                    "neutral:bigint,avg_toxicity:double,negativity_rate:double>>"),
        "total_users": "bigint",
        "top_risky": "array<struct<author:string,risk_score:double,risk_rank:bigint>>",
    }
    return doc.select(*[(F.col(c) if c in doc.columns else F.lit(None)).cast(t).alias(c)
                        for c, t in columns.items()])


#: Seconds for which a served value lives after it was written.
LIFETIMES = {"latency": 60, "trends": 120, "throughput": 120, "peak": 300, "burst": 300, "rate": 400}


def serving_values(posts: DataFrame, as_of: dt.datetime, last: int = 1000, sla_ms: int = 2000,
                   small: int = 20, keep: int = 50) -> DataFrame:
    """What the dashboard reads at ``as_of``: ``key``, ``written_at``, ``value`` (JSON) and ``ttl_s``.

    ``latency``, ``trends``, ``peak`` and ``burst`` hold the newest snapshot of their kind,
    ``throughput:<minute>`` and ``rate:<second>`` one value per minute and second (epoch seconds).
    A value is gone ``ttl_s`` seconds after it was written (:data:`LIFETIMES`). ``bursts`` and
    ``sla_violations`` list the newest ``keep`` alerts and never expire. Kinds without data have no row.

    ``posts`` carry the monitor flags and ``latency_us``. They are classified once, into counts per
    second, and every windowed value is added up from those.
    """
    upto = posts.filter(F.col("processed_at") <= _ts(as_of))
    seconds = reliable_checkpoint(M.rates_per_second(upto))
    second = F.col("second_start")

    def value(kind: str, rows: DataFrame, written: Column, fields: Sequence[str], part: Column | None = None) -> DataFrame:
        key = F.lit(kind) if part is None else F.concat(F.lit(f"{kind}:"), F.unix_seconds(part).cast("string"))
        return rows.select(key.alias("key"), written.alias("written_at"), json_value(fields).alias("value"),
                           F.lit(LIFETIMES.get(kind)).cast("long").alias("ttl_s"))

    def alive(rows: DataFrame, kind: str, written: Column) -> DataFrame:
        return rows.filter((written <= _ts(as_of)) & (written > _ts(as_of - dt.timedelta(seconds=LIFETIMES[kind]))))

    def newest(rows: DataFrame, time_col: str, n: int = 1) -> DataFrame:
        return rows.orderBy(F.col(time_col).desc()).limit(n)

    micros = F.unix_micros(second)
    slides = seconds.select((micros - F.pmod(micros, F.lit(10_000_000))).alias("bucket"), *[
        F.col(a).alias(b) for a, b in zip(SERIES[1:], M.TREND_COUNTS, strict=True)])
    trends = M.trends_from_counts(slides).filter(F.col("window_end") <= _ts(as_of))
    # A peak is judged against the eleven windows before it; a window ends every ten seconds.
    peaks = M.detect_peaks(newest(trends, "window_end", LIFETIMES["peak"] // 10 + 11))
    windows = seconds.groupBy(F.window(second, "30 seconds").alias("w")).agg(
        F.sum("hate").alias("hate_count"), F.sum("terruco").alias("terruco_count"))
    bursts = M.alerts_from_windows(windows).filter(F.col("detected_at") <= _ts(as_of))
    minutes = seconds.groupBy(F.date_trunc("minute", second).alias("minute_start")).agg(
        F.sum("total").alias("posts"), F.max("second_start").alias("written"))
    violations = upto.agg(F.count_if(F.col("latency_us") > sla_ms * 1000).alias("_violations"))
    latency = one_row({"v": violations, "l": _newest_latencies(upto, last)}).select(
        F.col("_newest.broker_ts").alias("written"),
        *[c.alias(name) for name, c in _latency_figures(F.col("_violations"), sla_ms, small).items()])

    trend_fields = ["window_end", "window_seconds", *M.TREND_COUNTS, "total"]
    burst_fields = ["window_end", "hate_count", "terruco_count", "total_toxic", "threshold"]
    parts = [
        value("latency", alive(latency, "latency", F.col("written")), F.col("written"), list(latency.columns[1:])),
        value("trends", newest(alive(trends, "trends", F.col("window_end")), "window_end"), F.col("window_end"), trend_fields),
        value("peak", newest(alive(peaks, "peak", F.col("detected_at")), "detected_at"), F.col("detected_at"), peaks.columns),
        value("burst", newest(alive(bursts, "burst", F.col("detected_at")), "detected_at"), F.col("detected_at"), burst_fields),
        value("throughput", alive(minutes, "throughput", F.col("written")), F.col("written"), ["posts"], F.col("minute_start")),
        value("rate", alive(seconds, "rate", second), second, list(SERIES), second),
    ]
    for name, alerts, time_col in (("bursts", bursts, "detected_at"), ("sla_violations", M.sla_alerts(upto, sla_ms), "timestamp")):
        listed = newest(alerts, time_col, keep).select(F.struct(
            F.col(time_col).alias("at"), *[c for c in alerts.columns if c not in ("type", time_col)]).alias("alert"))
        lists = listed.agg(F.max("alert.at").alias("written"), F.sort_array(F.collect_list("alert"), asc=False).alias("alerts"))
        parts.append(value(name, lists.filter("written IS NOT NULL"), F.col("written"), ["alerts"]))
    return reduce(DataFrame.unionByName, parts)
