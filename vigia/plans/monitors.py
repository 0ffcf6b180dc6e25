"""Monitor jobs in their bounded form over the landed raw posts (every delivery counts)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.functions.timefn import parse_event_time
from vigia.operators import classify as C
from vigia.operators import monitor as M
from vigia.operators import serving as S
from vigia.plans import inputs


def _flagged(spark: SparkSession, root: str) -> DataFrame:
    return M.flagged(inputs.posts(spark, root))


def _with_latency(spark: SparkSession, root: str) -> DataFrame:
    posts = inputs.posts(spark, root).withColumn("processed_at", F.col("broker_ts"))
    return M.with_latency(posts)


def sliding_trends(spark: SparkSession, root: str) -> DataFrame:
    """Flag counts per one-minute window sliding every ten seconds."""
    return M.sliding_trends(_flagged(spark, root))


def detect_peaks(spark: SparkSession, root: str) -> DataFrame:
    """Trend windows whose total jumps above twice the recent mean."""
    return M.detect_peaks(M.sliding_trends(_flagged(spark, root)))


def burst_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts for 30-second windows where hate plus terror-branding flags reach five."""
    return M.burst_alerts(_flagged(spark, root))


def burst_authors(spark: SparkSession, root: str) -> DataFrame:
    """The authors behind each burst window and their share of its flags."""
    return M.burst_authors(_flagged(spark, root))


def author_burst_recurrence(spark: SparkSession, root: str) -> DataFrame:
    """Authors behind two or more burst windows, ranked by windows and toxic points."""
    return M.author_burst_recurrence(M.burst_authors(_flagged(spark, root)))


def running_totals(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime counters of processed posts and of each flag."""
    return M.running_totals(_flagged(spark, root))


def volume_by_provenance(spark: SparkSession, root: str) -> DataFrame:
    """Post counts per platform and per dataset of origin."""
    return M.volume_by_provenance(inputs.table(spark, root, "raw_posts"))


def throughput_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Posts per processing minute."""
    return M.throughput_per_minute(inputs.table(spark, root, "raw_posts"), "broker_ts")


def rates_per_second(spark: SparkSession, root: str) -> DataFrame:
    """Per-second counts of posts and of each flag."""
    return M.rates_per_second(_flagged(spark, root))


def live_feed(spark: SparkSession, root: str) -> DataFrame:
    """The 100 newest hate or terror-branding posts."""
    return M.live_feed(_flagged(spark, root))


def topic_counts(spark: SparkSession, root: str) -> DataFrame:
    """Posts per campaign topic, every topic shown."""
    return M.topic_counts(C.classify_topics(inputs.posts(spark, root)))


def recent_by_topic(spark: SparkSession, root: str) -> DataFrame:
    """The 20 newest posts per campaign topic."""
    posts = C.classify_topics(inputs.posts(spark, root))
    return M.recent_by_topic(posts, time_col="broker_ts")


def sla_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One alert per post whose ingestion latency exceeds two seconds."""
    return M.sla_alerts(_with_latency(spark, root))


def latency_stats(spark: SparkSession, root: str) -> DataFrame:
    """Running latency snapshot per event: mean and p95 of the last 1,000, violations so far."""
    return M.latency_stats(_with_latency(spark, root))


def latency_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Hourly latency median, p95 and p99 from quantile sketches."""
    return M.latency_quantiles(_with_latency(spark, root))


def source_latency(spark: SparkSession, root: str) -> DataFrame:
    """Latency median, p95 and p99 per platform and hour, to tell which producer lags."""
    platform = F.coalesce(F.col("source"), F.lit("unknown")).alias("source")
    return M.latency_quantiles(_with_latency(spark, root), by=[platform])


def distinct_authors_approx(spark: SparkSession, root: str) -> DataFrame:
    """Distinct authors per day and platform."""
    return M.distinct_authors(inputs.table(spark, root, "raw_posts"), "broker_ts")


def event_time_watermark(spark: SparkSession, root: str, delay: str = "5 seconds") -> DataFrame:
    """Posts with their parsed event time and a 5 s watermark declared on it for later windows."""
    posts = inputs.table(spark, root, "raw_posts")
    timed = posts.select("post_id", "timestamp", parse_event_time(F.col("timestamp")).alias("event_time"))
    return timed.withWatermark("event_time", delay)


def route_posts(spark: SparkSession, root: str) -> DataFrame:
    """The raw topic of each post by platform."""
    return M.route_posts(inputs.table(spark, root, "raw_posts"))


# ---------------------------------------------------------------------------------------------
# Serving figures. The instant defaults to the newest processing time in the data ("now").
# ---------------------------------------------------------------------------------------------

def latest_time(df: DataFrame, col: str = "broker_ts") -> dt.datetime:
    """The newest time in ``col`` as an aware UTC instant (epoch when the table is empty)."""
    micros = df.agg(F.unix_micros(F.max(col)).alias("m")).first()["m"] or 0
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def _serving_input(spark: SparkSession, root: str) -> DataFrame:
    flagged = _flagged(spark, root)
    return M.with_latency(flagged)


def kpi_snapshot(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Dashboard headline figures at the newest processing time in the data (or ``as_of``)."""
    posts = _serving_input(spark, root)
    at = as_of or latest_time(inputs.table(spark, root, "raw_posts"))
    return S.kpi_snapshot(posts, at)


def serving_snapshot(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Every value the dashboard can read at the newest processing time in the data (or ``as_of``)."""
    return S.serving_values(_serving_input(spark, root), as_of or latest_time(inputs.table(spark, root, "raw_posts")))


def _now_seconds(spark: SparkSession, root: str) -> int:
    latest = latest_time(inputs.table(spark, root, "raw_posts"))
    return int(latest.timestamp()) + 2


def _rates_within(spark: SparkSession, root: str, now: int, window: int) -> DataFrame:
    """Per-second rates of the timeline's posts; the scan reads only their time range."""
    start, end = S.timeline_span(now, window)
    posts = inputs.posts(spark, root).filter((F.col("broker_ts") >= F.lit(start)) & (F.col("broker_ts") < F.lit(end)))
    return M.rates_per_second(M.flagged(posts))


def timeline(spark: SparkSession, root: str, now: int | None = None, window: int = 60) -> DataFrame:
    """Per-second rates of the last minute before ``now``, bucketed to about forty points."""
    now = now if now is not None else _now_seconds(spark, root)
    return S.timeline(_rates_within(spark, root, now, window), now, window)


def timeline_trend(spark: SparkSession, root: str, now: int | None = None,
                   window: int = 60) -> DataFrame:
    """Current rate and half-over-half change of each timeline series."""
    now = now if now is not None else _now_seconds(spark, root)
    return S.timeline_trend(_rates_within(spark, root, now, window), now, window)


def recent_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The ten newest burst alerts and the ten newest SLA alerts."""
    bursts = M.burst_alerts(_flagged(spark, root))
    sla = M.sla_alerts(_with_latency(spark, root))
    return S.recent_alerts(bursts, sla)
