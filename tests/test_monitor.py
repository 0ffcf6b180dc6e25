"""Monitors and serving figures: small built cases from the rules, and brute force on the odd
tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import numpy as np
import pytest

from vigia.operators import classify as C
from vigia.operators import monitor as M
from vigia.operators import serving as S
from vigia.sources.tables import read_table

T0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def flagged_odd(spark, odd):
    return M.flagged(read_table(spark, odd, "raw_posts")).cache()


def trends_from_totals(spark, totals):
    rows = [(T0 + dt.timedelta(seconds=10 * i), T0 + dt.timedelta(seconds=10 * i + 60), t)
            for i, t in enumerate(totals)]
    return spark.createDataFrame(rows, "window_start timestamp, window_end timestamp, total bigint")


def test_peaks_examples(spark):
    peaks = M.detect_peaks(trends_from_totals(spark, [2, 2, 20])).collect()
    assert [(p["current_count"], p["average"], p["multiplier"]) for p in peaks] == [(20, 8.0, 2.5)]
    assert M.detect_peaks(trends_from_totals(spark, [0, 100])).count() == 0


def test_peaks_match_a_loop_across_bucket_edges(spark):
    rng = np.random.default_rng(7)
    totals = [int(x) for x in rng.integers(0, 30, 400)]
    got = [(p["detected_at"], p["current_count"], p["average"])
           for p in M.detect_peaks(trends_from_totals(spark, totals), bucket_rows=37)
           .orderBy("detected_at").collect()]
    expected = []
    for i, t in enumerate(totals):
        h = totals[max(0, i - 11):i + 1]
        if t * len(h) > 2 * sum(h) and t > 5:
            expected.append((T0 + dt.timedelta(seconds=10 * i + 60), t,
                             int((2 * 10 * sum(h) + len(h)) // (2 * len(h))) / 10))
    assert [(a.replace(tzinfo=None), b, c) for a, b, c in got] == [
        (a.replace(tzinfo=None), b, c) for a, b, c in expected]


def latency_frame(spark, lat_ms):
    rows = [(f"p{i}", T0 + dt.timedelta(seconds=i), 0, i, int(v * 1000)) for i, v in enumerate(lat_ms)]
    return spark.createDataFrame(
        rows, "post_id string, broker_ts timestamp, kafka_partition int, kafka_offset bigint, latency_us bigint")


def test_latency_stats_examples(spark):
    got = M.latency_stats(latency_frame(spark, [2000, 2001, 5])).orderBy("processed").collect()
    assert [g["sla_violations"] for g in got] == [0, 0, 1]
    assert got[-1]["sla_violation_rate"] == 33.33
    got = M.latency_stats(latency_frame(spark, list(range(21, 0, -1)))).orderBy("processed").collect()
    assert got[19]["p95_latency_ms"] == 2.0 and got[20]["p95_latency_ms"] == 20.0


def test_latency_stats_match_a_loop(spark):
    rng = np.random.default_rng(3)
    lat = [float(x) for x in np.round(rng.exponential(800, 2600), 3)]
    got = M.latency_stats(latency_frame(spark, lat), last=1000, bucket_rows=1100).orderBy(
        "processed").collect()
    assert len(got) == len(lat)
    hist, viol = [], 0
    for i, v in enumerate(lat):
        us = int(v * 1000)
        hist.append(us)
        w = hist[-1000:]
        p95 = us if len(w) <= 20 else sorted(w)[(95 * len(w)) // 100]
        row = got[i]
        assert row["processed"] == i + 1
        assert row["p95_latency_ms"] == round(p95 / 1000, 2) or abs(row["p95_latency_ms"] - p95 / 1000) < 0.006
        assert abs(row["avg_latency_ms"] - sum(w) / len(w) / 1000) < 0.006
        assert row["sla_violations"] == viol
        viol += us > 2_000_000


def test_burst_alerts_examples(spark):
    both = [("a", T0 + dt.timedelta(seconds=s), True, True) for s in (1, 2, 3)]
    hate_only = [("b", T0 + dt.timedelta(seconds=31 + s), True, False) for s in range(4)]
    df = spark.createDataFrame(both + hate_only,
                               "author string, processed_at timestamp, is_hate_speech boolean, is_terruco boolean")
    alerts = M.burst_alerts(df).collect()
    assert [(a["total_toxic"], a["window_end"]) for a in alerts] == [
        (6, int((T0 + dt.timedelta(seconds=30)).timestamp() * 1000))]
    shares = M.burst_authors(df).collect()
    assert [(s["author"], s["toxic_points"], s["share"]) for s in shares] == [("a", 6, 1.0)]


def _recurrence_by_loop(rows, size_s=30, threshold=5, min_windows=2):
    points = Counter()
    for author, ts, hate, terruco in rows:
        end = (int(ts.timestamp()) // size_s + 1) * size_s * 1000
        points[(end, author or "")] += int(hate) + int(terruco)
    totals = Counter()
    for (end, _), p in points.items():
        totals[end] += p
    per = {}
    for (end, author), p in points.items():
        if p > 0 and totals[end] >= threshold:
            w, tp, share, first, last = per.get(author, (0, 0, 0.0, end, end))
            per[author] = (w + 1, tp + p, max(share, p / totals[end]), min(first, end), max(last, end))
    kept = sorted(((a, *v) for a, v in per.items() if v[0] >= min_windows),
                  key=lambda r: (-r[1], -r[2], r[0]))
    return [(i + 1, *r) for i, r in enumerate(kept)]


def test_author_burst_recurrence_matches_a_loop(spark, flagged_odd):
    rng = np.random.default_rng(11)
    authors = ["ana", "ben", None, "", "cruz"]  # made-up authors; None and '' both count as ''
    rows = [(authors[int(rng.integers(0, 5))], T0 + dt.timedelta(seconds=int(rng.integers(0, 600))),
             bool(rng.integers(0, 2)), bool(rng.integers(0, 3) == 0)) for _ in range(400)]
    rows += rows[:20]  # repeated posts count again
    df = spark.createDataFrame(rows, "author string, processed_at timestamp, is_hate_speech boolean, "
                                     "is_terruco boolean")
    got = [tuple(r) for r in M.author_burst_recurrence(M.burst_authors(df)).collect()]
    assert sorted(got) == _recurrence_by_loop(rows)
    landed = flagged_odd.select("author", "processed_at", "is_hate_speech", "is_terruco").collect()
    got = [tuple(r) for r in M.author_burst_recurrence(M.burst_authors(flagged_odd)).collect()]
    assert sorted(got) == _recurrence_by_loop([tuple(r) for r in landed])


def test_window_counts_match_brute_force(flagged_odd):
    pdf = flagged_odd.select("processed_at", "is_hate_speech", "is_terruco", "is_discrimination",
                             "is_political").toPandas()
    trends = {r["window_start"]: r for r in M.sliding_trends(flagged_odd).collect()}
    exp = Counter()
    for _, r in pdf.iterrows():
        secs = int(r["processed_at"].timestamp())
        first = secs - secs % 10
        for k in range(6):
            exp[first - 10 * k] += int(r["is_hate_speech"]) + int(r["is_terruco"]) + int(
                r["is_discrimination"]) + int(r["is_political"])
    got = {int(k.timestamp()): v["total"] for k, v in trends.items()}
    assert got == dict(exp)
    rates = M.rates_per_second(flagged_odd).collect()
    assert sum(r["total"] for r in rates) == len(pdf)
    totals = M.running_totals(flagged_odd).first()
    assert totals["processed"] == len(pdf) and totals["hate"] == int(pdf["is_hate_speech"].sum())


def test_volume_by_provenance(spark, odd):
    raw = read_table(spark, odd, "raw_posts")
    pdf = raw.select("source", "origin").toPandas()
    got = {(r["dimension"], r["value"]): r["posts"] for r in M.volume_by_provenance(raw).collect()}
    src = pdf["source"].fillna("").replace("", "unknown")
    assert {v: c for (d, v), c in got.items() if d == "source"} == src.value_counts().to_dict()
    org = pdf["origin"][pdf["origin"].notna() & (pdf["origin"] != "")]
    assert {v: c for (d, v), c in got.items() if d == "origin"} == org.value_counts().to_dict()


def test_topic_counts_and_recent(spark, odd):
    posts = C.classify_topics(read_table(spark, odd, "raw_posts"))
    counts = {r["topic"]: r["posts"] for r in M.topic_counts(posts).collect()}
    assert len(counts) == 8 and all(v >= 0 for v in counts.values())
    recent = M.recent_by_topic(posts, 3, time_col="broker_ts").collect()
    exploded = posts.selectExpr("explode(topics) as topic", "broker_ts").toPandas()
    for topic, g in exploded.groupby("topic"):
        newest = sorted(g["broker_ts"], reverse=True)[:3]
        mine = sorted((r["timestamp"] for r in recent if r["topic"] == topic), reverse=True)
        assert [m.replace(tzinfo=None) for m in mine] == [n.to_pydatetime().replace(tzinfo=None) for n in newest]


def test_timeline_layout():
    assert S.timeline_layout(60) == (60, 2, 30)
    assert S.timeline_layout(100) == (100, 2, 50)
    assert S.timeline_layout(300) == (300, 8, 37)
    assert S.timeline_layout(5) == (10, 1, 10)


def test_timeline_and_trend(spark):
    now = int(T0.timestamp()) + 1000
    start = now - 30 * 2 - 1
    rows = [(dt.datetime.fromtimestamp(start + s, dt.timezone.utc), 1 if s < 30 else 3, 1, 0, 0, 0)
            for s in range(60)]
    rates = spark.createDataFrame(rows, "second_start timestamp, total bigint, hate bigint, "
                                  "terruco bigint, discrim bigint, political bigint")
    tl = S.timeline(rates, now, 60).orderBy("t").collect()
    assert len(tl) == 30 and tl[0]["t"] == start + 2 and tl[0]["total"] == 1.0 and tl[-1]["total"] == 3.0
    trend = {r["series"]: r for r in S.timeline_trend(rates, now, 60).collect()}
    assert trend["total"]["trend"] == 200.0 and trend["total"]["current"] == 3
    assert trend["hate"]["trend"] == 0.0 and trend["terruco"]["trend"] == 0.0


def _within_rank(values, q, got, tolerance=0.01):
    ordered = sorted(values)
    n = len(ordered)
    target = max(1, -(-int(q * 1000) * n // 1000))
    ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
    return any(abs(r - target) <= tolerance * n + 1e-9 for r in ranks)


def test_latency_quantiles_per_platform_match_sorted_values(spark, odd):
    from pyspark.sql import functions as F

    posts = read_table(spark, odd, "raw_posts").withColumn("processed_at", F.col("broker_ts"))
    lat = M.with_latency(posts)
    platform = F.coalesce(F.col("source"), F.lit("unknown")).alias("source")
    got = M.latency_quantiles(lat, by=[platform]).collect()
    pdf = lat.select(F.coalesce("source", F.lit("unknown")).alias("source"),
                     F.date_trunc("hour", "processed_at").alias("hour"), "latency_us").toPandas()
    groups = {k: [v / 1000.0 for v in g["latency_us"]] for k, g in pdf.groupby(["source", "hour"])}
    assert len(got) == len(groups)
    for r in got:
        values = groups[(r["source"], r["hour_start"])]
        assert r["posts"] == len(values)
        for q, col in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
            assert _within_rank(values, q, r[col]), (r["source"], r["hour_start"], col)
