"""Monitors over the post stream, in their bounded (table) form.

Each operator also works on a streaming DataFrame where Structured Streaming supports it (see
``vigia.streaming``). Every post counts, repeats included, and ``processed_at`` is the time a post was
processed (the broker time for landed posts). Window aggregates combine map-side; monitors that
need an ordered look-back use the bucket-and-halo layout of :mod:`vigia.operators.sequence`.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigia.functions.numeric import div_round, scaled
from vigia.functions.timefn import latency_us, parse_event_time, us_to_ms
from vigia.lexicon import DEFAULT, Lexicon
from vigia.operators import classify as C
from vigia.operators.common import explode_present, top_n, top_n_per_group
from vigia.operators.sequence import attach_bucket_values, bucket_prefix, with_halo, with_position
from vigia.session import ship_python_code

FLAG_COLUMNS = ("is_hate_speech", "is_terruco", "is_discrimination", "is_political")


def flagged(posts: DataFrame, lexicon: Lexicon = DEFAULT, time_col: str = "broker_ts") -> DataFrame:
    """Posts with the analysis columns, the four monitor flags and ``processed_at``."""
    scored = C.flags(C.with_scores(posts, lexicon))
    return scored.withColumn("processed_at", F.col(time_col))


def _count(flag: str) -> Column:
    return F.count_if(F.col(flag))


# ---------------------------------------------------------------------------------------------
# Windowed counts
# ---------------------------------------------------------------------------------------------

TREND_COUNTS = ("hate_count", "terruco_count", "discrimination_count", "political_count")


def slide_counts(df: DataFrame, slide_s: int = 10, time_col: str = "processed_at") -> DataFrame:
    """Flag counts per ``slide_s`` bucket (``bucket``: its start in microseconds since the epoch).

    Counts of separate parts of the input can be added up.
    """
    us = F.unix_micros(F.col(time_col))
    return df.filter(F.col(time_col).isNotNull()).groupBy(
        (us - F.pmod(us, F.lit(slide_s * 1_000_000))).alias("bucket")).agg(
        *[_count(flag).alias(name) for flag, name in zip(FLAG_COLUMNS, TREND_COUNTS, strict=True)])


def trends_from_counts(buckets: DataFrame, size_s: int = 60, slide_s: int = 10) -> DataFrame:
    """Sliding windows from bucket counts: each bucket is added to the windows that cover it."""
    if size_s % slide_s:
        raise ValueError("size_s must be a multiple of slide_s")
    covering = buckets.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(size_s // slide_s - 1))).alias("_k"))
    agg = covering.groupBy((F.col("bucket") - F.col("_k") * slide_s * 1_000_000).alias("_start")).agg(
        *[F.sum(c).cast("long").alias(c) for c in TREND_COUNTS])
    return agg.select(
        F.timestamp_micros("_start").alias("window_start"),
        F.timestamp_micros(F.col("_start") + size_s * 1_000_000).alias("window_end"),
        F.lit(size_s).cast("long").alias("window_seconds"), *TREND_COUNTS,
        (F.col("hate_count") + F.col("terruco_count") + F.col("discrimination_count")
         + F.col("political_count")).alias("total"),
    )


def sliding_trends(df: DataFrame, size_s: int = 60, slide_s: int = 10,
                   time_col: str = "processed_at") -> DataFrame:
    """Flag counts per sliding window; ``total`` is the sum of the four counts, not the post count.

    Windows start at multiples of ``slide_s`` since the epoch and cover ``size_s`` (a multiple of
    ``slide_s``); a window is present when a post falls in it. Posts are counted once per
    ``slide_s`` bucket, so no post is copied once per window.
    """
    return trends_from_counts(slide_counts(df, slide_s, time_col), size_s, slide_s)


def detect_peaks(trends: DataFrame, history: int = 12, min_total: int = 5,
                 bucket_rows: int = 100_000) -> DataFrame:
    """Trend windows whose total exceeds twice the mean of the last ``history`` emitted windows
    (this one included) and ``min_total``.

    ``average`` and ``multiplier = total / max(average, 1)`` are rounded to 1 decimal, exactly.
    """
    pos = with_position(trends.select("window_end", "total"), [F.col("window_end")])
    framed = with_halo(pos, history - 1, bucket_rows)
    frame = Window.partitionBy("_bucket").orderBy("_pos").rowsBetween(-(history - 1), 0)
    stats = framed.select(
        "*", F.sum("total").over(frame).alias("_sum"), F.count(F.lit(1)).over(frame).alias("_n"))
    own = stats.filter(~F.col("_halo"))
    total, s, n = F.col("total"), F.col("_sum"), F.col("_n")
    peaks = own.filter((total * n > s * 2) & (total > min_total))
    multiplier = F.when(s >= n, scaled(div_round(total * n * 10, s), 10)).otherwise(
        total.cast("double"))
    return peaks.select(
        F.col("window_end").alias("detected_at"),
        total.alias("current_count"),
        scaled(div_round(s * 10, n), 10).alias("average"),
        multiplier.alias("multiplier"),
    )


def burst_windows(df: DataFrame, size_s: int = 30, time_col: str = "processed_at") -> DataFrame:
    win = F.window(time_col, f"{size_s} seconds")
    return df.groupBy(win.alias("w")).agg(
        _count("is_hate_speech").alias("hate_count"), _count("is_terruco").alias("terruco_count"))


def burst_alerts(df: DataFrame, size_s: int = 30, threshold: int = 5,
                 time_col: str = "processed_at") -> DataFrame:
    """``BURST_DETECTED`` per tumbling window where hate + terruco flags reach ``threshold``."""
    return alerts_from_windows(burst_windows(df, size_s, time_col), size_s, threshold)


def alerts_from_windows(windows: DataFrame, size_s: int = 30, threshold: int = 5) -> DataFrame:
    """The alert of each window (``w``, ``hate_count``, ``terruco_count``) that reaches ``threshold``."""
    total = F.col("hate_count") + F.col("terruco_count")
    return windows.filter(total >= threshold).select(
        F.lit("BURST_DETECTED").alias("type"),
        F.unix_millis(F.col("w.end")).alias("window_end"),
        "hate_count", "terruco_count",
        total.alias("total_toxic"),
        F.lit(threshold).cast("long").alias("threshold"),
        F.lit(size_s).cast("long").alias("window_seconds"),
        F.col("w.end").alias("detected_at"),
    )


def burst_authors(df: DataFrame, size_s: int = 30, threshold: int = 5,
                  time_col: str = "processed_at") -> DataFrame:
    """Authors of flagged posts in each burst window with their share of the window's toxic total.

    Points are aggregated per (window, author) first; the window total is the sum over its authors,
    so no join with the alert table is needed.
    """
    points = (F.col("is_hate_speech").cast("long") + F.col("is_terruco").cast("long"))
    # Flags are tested after the aggregation: a filter on them before it would be pushed down
    # and evaluate the lexicon matching a second time.
    scored = df.select(F.window(time_col, f"{size_s} seconds").alias("w"),
                       F.coalesce(F.col("author"), F.lit("")).alias("author"), points.alias("p"))
    per_author = scored.groupBy("w", "author").agg(F.sum("p").alias("toxic_points")).filter(
        F.col("toxic_points") > 0)
    window_total = F.sum("toxic_points").over(Window.partitionBy("w"))
    with_total = per_author.withColumn("_total", window_total).filter(F.col("_total") >= threshold)
    return with_total.select(
        F.unix_millis(F.col("w.end")).alias("window_end"), "author",
        F.col("toxic_points").cast("long").alias("toxic_points"),
        (F.col("toxic_points").cast("double") / F.col("_total").cast("double")).alias("share"))


def author_burst_recurrence(bursts: DataFrame, min_windows: int = 2) -> DataFrame:
    """Authors who drive toxic bursts again and again, from :func:`burst_authors` rows.

    Per author with at least ``min_windows`` burst windows: the number of windows, the toxic points
    over them, the largest share held in one window and the first and last window end. ``rank``
    orders by windows, then points (descending), then author; it is a distributed row position, so
    the ranking never gathers the authors into one task.
    """
    per = bursts.groupBy("author").agg(
        F.count(F.lit(1)).alias("burst_windows"),
        F.sum("toxic_points").cast("long").alias("toxic_points"),
        F.max("share").alias("max_share"),
        F.min("window_end").alias("first_window_end"),
        F.max("window_end").alias("last_window_end"),
    ).filter(F.col("burst_windows") >= min_windows)
    order = [F.col("burst_windows").desc(), F.col("toxic_points").desc(), F.col("author").asc()]
    return with_position(per, order, "rank").select(
        "rank", "author", "burst_windows", "toxic_points", "max_share", "first_window_end",
        "last_window_end")


def running_totals(df: DataFrame) -> DataFrame:
    return df.agg(
        F.count(F.lit(1)).alias("processed"),
        _count("is_hate_speech").alias("hate"),
        _count("is_terruco").alias("terruco"),
        _count("is_discrimination").alias("discrimination"),
    )


def volume_by_provenance(df: DataFrame) -> DataFrame:
    """Post counts per platform (null and '' as 'unknown') and per non-empty dataset of origin."""
    src = F.when(F.col("source").isNull() | (F.col("source") == ""), F.lit("unknown")).otherwise(
        F.col("source"))
    origin_ok = F.col("origin").isNotNull() & (F.col("origin") != "")
    pairs = F.array_compact(F.array(
        F.struct(F.lit("source").alias("dimension"), src.alias("value")),
        F.when(origin_ok, F.struct(F.lit("origin").alias("dimension"), F.col("origin").alias("value"))),
    ))
    exploded = explode_present(df, pairs, "d")
    return exploded.groupBy(F.col("d.dimension").alias("dimension"), F.col("d.value").alias("value")).agg(
        F.count(F.lit(1)).alias("posts"))


def throughput_per_minute(df: DataFrame, time_col: str = "processed_at") -> DataFrame:
    return df.groupBy(F.date_trunc("minute", F.col(time_col)).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("posts"))


def rates_per_second(df: DataFrame, time_col: str = "processed_at") -> DataFrame:
    return df.groupBy(F.date_trunc("second", F.col(time_col)).alias("second_start")).agg(
        F.count(F.lit(1)).alias("total"),
        _count("is_hate_speech").alias("hate"),
        _count("is_terruco").alias("terruco"),
        _count("is_discrimination").alias("discrim"),
        _count("is_political").alias("political"),
    )


def live_feed(df: DataFrame, n: int = 100, time_col: str = "processed_at") -> DataFrame:
    """The ``n`` newest hate or terror-branding posts, rank 1 = newest."""
    # Candidates sort first, so the n first rows hold every candidate of the top n; the flag is
    # tested after the limit, where it cannot be pushed down into the classification.
    rows = df.select(
        (F.col("is_hate_speech") | F.col("is_terruco")).alias("_cand"),
        F.col("text_preview").alias("text"), F.col("toxicity_score").alias("toxicity"),
        F.col("discrimination_types").alias("types"), "is_terruco", "source", "origin",
        F.col(time_col).alias("processed_at"))
    ranked = top_n(rows, [F.col("_cand").desc(), F.col("processed_at").desc()], n).filter("_cand")
    return ranked.select("rank", "text", "toxicity", "types", "is_terruco", "source", "origin",
                         "processed_at")


# ---------------------------------------------------------------------------------------------
# Topics
# ---------------------------------------------------------------------------------------------

def topic_counts(df: DataFrame, lexicon: Lexicon = DEFAULT) -> DataFrame:
    """Posts per topic label, every label shown (zero when none); a post counts in each topic."""
    counts = explode_present(df, F.col("topics"), "topic").groupBy("topic").agg(
        F.count(F.lit(1)).alias("posts"))
    labels = df.sparkSession.createDataFrame([(t,) for t in lexicon.topic_labels], "topic string")
    # The label list is a fixed vocabulary of a handful of rows.
    return F.broadcast(labels).join(counts, "topic", "left").select(
        "topic", F.coalesce(F.col("posts"), F.lit(0)).cast("long").alias("posts"))


def recent_by_topic(df: DataFrame, n: int = 20, time_col: str = "processed_at") -> DataFrame:
    """The ``n`` newest posts per topic label (first 80 code points of the text)."""
    rows = explode_present(df, F.col("topics"), "topic",
                           F.substring(F.coalesce(F.col("text"), F.lit("")), 1, 80).alias("text"),
                           F.coalesce(F.col("source"), F.lit("")).alias("source"),
                           F.col(time_col).alias("timestamp"))
    ranked = top_n_per_group(rows, ["topic"], [F.col("timestamp").desc()], n)
    return ranked.select("topic", "rank", "text", "source", "timestamp")


# ---------------------------------------------------------------------------------------------
# Latency
# ---------------------------------------------------------------------------------------------

def with_latency(df: DataFrame, time_col: str = "processed_at", ts_col: str = "timestamp") -> DataFrame:
    """Add ``event_time`` (parsed send time) and ``latency_us`` (0 without an event time)."""
    ev = parse_event_time(F.col(ts_col))
    return df.withColumn("event_time", ev).withColumn("latency_us", latency_us(F.col(time_col), ev))


def sla_alerts(df: DataFrame, sla_ms: int = 2000, time_col: str = "processed_at") -> DataFrame:
    """One ``SLA_VIOLATION`` per post whose latency is strictly above ``sla_ms``."""
    over = df.filter(F.col("latency_us") > F.lit(sla_ms * 1000))
    return over.select(
        F.lit("SLA_VIOLATION").alias("type"), us_to_ms(F.col("latency_us")).alias("latency_ms"),
        F.lit(sla_ms).cast("long").alias("sla_ms"), "post_id", F.col(time_col).alias("timestamp"))


LATENCY_STATS_SCHEMA = T.StructType([
    T.StructField("processed", T.LongType()),
    T.StructField("post_id", T.StringType()),
    T.StructField("last_latency_ms", T.DoubleType()),
    T.StructField("avg_latency_ms", T.DoubleType()),
    T.StructField("p95_latency_ms", T.DoubleType()),
    T.StructField("sla_violations", T.LongType()),
    T.StructField("sla_violation_rate", T.DoubleType()),
])


def _round_half_away(num: np.ndarray, den) -> np.ndarray:
    num = np.asarray(num, dtype=np.int64)
    den = np.asarray(den, dtype=np.int64)
    mag = (2 * np.abs(num) + den) // (2 * den)
    return np.where(num < 0, -mag, mag)


def _latency_bucket(last: int, sla_us: int, small: int):
    """Per-bucket pandas function: rolling mean/p95 of the last ``last`` latencies per event."""
    k_full = (95 * last) // 100

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_pos", kind="stable")
        lat = pdf["latency_us"].to_numpy(dtype=np.int64)
        pos = pdf["_pos"].to_numpy(dtype=np.int64)
        own = ~pdf["_halo"].to_numpy(dtype=bool)
        cs = np.concatenate([[0], np.cumsum(lat)])
        idx = np.nonzero(own)[0]
        w = np.minimum(pos[idx], last)
        start = idx + 1 - w
        start = np.maximum(start, 0)
        w = idx + 1 - start
        sums = cs[idx + 1] - cs[start]
        p95 = np.empty(len(idx), dtype=np.int64)
        full = w == last
        if full.any():
            from numpy.lib.stride_tricks import sliding_window_view
            views = sliding_window_view(lat, last)
            fidx = idx[full] - (last - 1)
            out = np.empty(len(fidx), dtype=np.int64)
            for c in range(0, len(fidx), 2048):
                block = views[fidx[c:c + 2048]]
                out[c:c + 2048] = np.partition(block, k_full, axis=1)[:, k_full]
            p95[full] = out
        for j in np.nonzero(~full)[0]:
            size = int(w[j])
            if size <= small:
                p95[j] = lat[idx[j]]
            else:
                window = lat[start[j]:idx[j] + 1]
                k = (95 * size) // 100
                p95[j] = np.partition(window, k)[k]
        viol = (lat[idx] > sla_us).astype(np.int64)
        prior = pdf["_viol_before"].to_numpy(dtype=np.int64)[idx] + np.cumsum(viol) - viol
        processed = pos[idx]
        return pd.DataFrame({
            "processed": processed,
            "post_id": pdf["post_id"].to_numpy()[idx],
            "last_latency_ms": _round_half_away(lat[idx], 10) / 100.0,
            "avg_latency_ms": _round_half_away(sums, 10 * w) / 100.0,
            "p95_latency_ms": _round_half_away(p95, 10) / 100.0,
            "sla_violations": prior,
            "sla_violation_rate": _round_half_away(prior * 10000, processed) / 100.0,
        })

    return run


def latency_stats(df: DataFrame, last: int = 1000, sla_ms: int = 2000, small: int = 20,
                  order: Sequence[str] = ("broker_ts", "kafka_partition", "kafka_offset"),
                  bucket_rows: int = 200_000) -> DataFrame:
    """Running latency snapshot per event, in event order on one logical shard.

    For event number ``processed``: mean and p95 of the last ``last`` latencies (p95 = the current
    latency while at most ``small`` are known, else the element at ``floor(0.95 * n)`` of the sorted
    window), the violations among earlier events and their rate. Events are positioned by a
    distributed sort and processed in buckets of ``bucket_rows`` with a halo of ``last - 1`` rows.
    """
    base = df.select("post_id", "latency_us", *order)
    pos = with_position(base, [F.col(c) for c in order]).select("_pos", "post_id", "latency_us")
    framed = with_halo(pos, last - 1, bucket_rows)
    viol = (F.col("latency_us") > F.lit(sla_ms * 1000)).cast("long")
    prior = bucket_prefix(framed, viol, "_viol_before")
    ready = attach_bucket_values(framed, prior)
    ship_python_code()
    return ready.groupBy("_bucket").applyInPandas(
        _latency_bucket(last, sla_ms * 1000, small), LATENCY_STATS_SCHEMA)


# ---------------------------------------------------------------------------------------------
# Approximate reporting at scale
# ---------------------------------------------------------------------------------------------

def latency_quantiles(df: DataFrame, time_col: str = "processed_at", accuracy: int = 10_000,
                      by: Sequence[Column] = ()) -> DataFrame:
    """Hourly p50/p95/p99 latency (ms) from mergeable quantile sketches; relative rank error
    ``1 / accuracy``. ``by`` adds grouping columns before the hour (e.g. the platform).

    Each task keeps one bounded sketch per group and the shuffle merges sketches, so a group that
    holds most of the posts costs no more memory than a small one.
    """
    ms = F.col("latency_us").cast("double") / 1000.0
    q = F.percentile_approx(ms, [0.5, 0.95, 0.99], accuracy)
    agg = df.groupBy(*by, F.date_trunc("hour", F.col(time_col)).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("posts"), q.alias("q"))
    keys = [c for c in agg.columns if c not in ("posts", "q")]
    return agg.select(*keys, "posts", F.col("q")[0].alias("p50_ms"),
                      F.col("q")[1].alias("p95_ms"), F.col("q")[2].alias("p99_ms"))


def distinct_authors(df: DataFrame, time_col: str = "processed_at", rsd: float | None = None) -> DataFrame:
    """Distinct non-empty authors per (UTC date, platform).

    By default the count is exact: (date, platform, author) keys are deduplicated map-side and the
    shuffle carries distinct keys only. With ``rsd`` a HyperLogLog++ sketch is used instead.
    """
    rows = df.filter(F.col("author").isNotNull() & (F.col("author") != "")).select(
        F.to_date(F.col(time_col)).alias("date"),
        F.coalesce(F.col("source"), F.lit("unknown")).alias("source"), "author")
    posts = rows.groupBy("date", "source").agg(F.count(F.lit(1)).alias("posts"))
    if rsd is not None:
        est = rows.groupBy("date", "source").agg(
            F.approx_count_distinct("author", rsd).alias("authors_estimate"))
    else:
        est = rows.distinct().groupBy("date", "source").agg(
            F.count(F.lit(1)).alias("authors_estimate"))
    return posts.join(est, ["date", "source"]).select(
        "date", "source", "posts", F.least("authors_estimate", "posts").alias("authors_estimate"))


def dedup_first_delivery(df: DataFrame, key: str = "post_id",
                         order: Sequence[str] = ("broker_ts", "kafka_partition", "kafka_offset"),
                         columns: Sequence[str] | None = None) -> DataFrame:
    """Bounded form of the stream de-duplicator: one row per non-empty key (earliest delivery);
    rows with a null or '' key all pass."""
    cols = list(columns or df.columns)
    keyed = df.filter(F.col(key).isNotNull() & (F.col(key) != ""))
    passthrough = df.filter(F.col(key).isNull() | (F.col(key) == "")).select(*cols)
    others = [c for c in cols if c != key]
    best = F.min_by(F.struct(*[F.col(c) for c in others]), F.struct(*[F.col(c) for c in order]))
    firsts = keyed.groupBy(key).agg(best.alias("_r")).select(
        key, *[F.col("_r")[c].alias(c) for c in others]).select(*cols)
    return firsts.unionByName(passthrough)


def route_posts(df: DataFrame) -> DataFrame:
    """The raw topic of each post: twitter and mastodon to raw-tweets, everything else to raw-comments."""
    return df.select("post_id", "source", route_column(F.col("source")).alias("routed_topic"))


def route_column(source: Column) -> Column:
    return F.when(source.isin("twitter", "mastodon"), F.lit("raw-tweets")).otherwise(
        F.lit("raw-comments"))
