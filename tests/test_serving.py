"""Dashboard figures worked by hand at chosen instants."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from vigia.operators import serving as S

T0 = dt.datetime(2026, 3, 1, 12, 0, 0, tzinfo=dt.timezone.utc)
COLUMNS = ("post_id string, processed_at timestamp, broker_ts timestamp, kafka_partition int, kafka_offset bigint, "
           "latency_us bigint, is_hate_speech boolean, is_terruco boolean, is_discrimination boolean, is_political boolean")


@pytest.fixture(scope="module")
def posts(spark):
    """Six hateful posts in one second, the last one three seconds late."""
    rows = [(f"p{i}", T0, T0, 0, i, 3_000_000 if i == 5 else 100_000, True, False, False, False) for i in range(6)]
    return spark.createDataFrame(rows, COLUMNS)


def served(posts, seconds: float) -> dict:
    return {r["key"]: json.loads(r["value"]) for r in S.serving_values(posts, T0 + dt.timedelta(seconds=seconds)).collect()}


def test_values_by_hand(posts):
    got = served(posts, 30)
    assert got["latency"] == {"avg_latency_ms": 583.33, "p95_latency_ms": 3000.0, "sla_violations": 0}
    assert got["trends"]["hate_count"] == 6 and got["trends"]["window_end"].startswith("2026-03-01T12:00:30")
    assert got["burst"]["total_toxic"] == 6
    second = int(T0.timestamp())
    assert got[f"throughput:{second}"] == {"posts": 6}
    assert got[f"rate:{second}"] == {"total": 6, "hate": 6, "terruco": 0, "discrim": 0, "political": 0}
    assert [a["post_id"] for a in got["sla_violations"]["alerts"]] == ["p5"]
    assert len(got["bursts"]["alerts"]) == 1 and "peak" not in got


# The last trend window ends 60 s after the posts, the burst window 30 s after them.
@pytest.mark.parametrize("kind, last_second", [
    ("latency", 59), ("throughput", 119), ("trends", 179), ("burst", 329), ("rate", 399)])
def test_values_expire(posts, kind, last_second):
    assert kind in {k.split(":")[0] for k in served(posts, last_second)}
    later = {k.split(":")[0] for k in served(posts, last_second + 1)}
    assert kind not in later and {"bursts", "sla_violations"} <= later


def test_a_peak_expires(spark):
    quiet = [(f"q{i}", T0 + dt.timedelta(seconds=i), T0, 0, i, 0, i % 60 == 0, False, False, False) for i in range(0, 600, 10)]
    at = T0 + dt.timedelta(seconds=601)
    loud = [(f"l{i}", at, at, 0, i, 0, True, False, False, False) for i in range(30)]
    posts = spark.createDataFrame(quiet + loud, COLUMNS)
    assert served(posts, 620)["peak"]["current_count"] >= 30
    assert "peak" in served(posts, 900) and "peak" not in served(posts, 1000)


def test_nothing_served_without_posts(posts):
    assert served(posts.limit(0), 10) == {}


def test_kpi_snapshot_by_hand(posts):
    got = S.kpi_snapshot(posts, T0 + dt.timedelta(seconds=30)).first()
    assert (got["total_processed"], got["hate_count"], got["terruco_count"], got["discrimination_count"]) == (6, 6, 0, 0)
    assert (got["hate_rate"], got["terruco_rate"]) == (100.0, 0.0)
    assert (got["avg_latency_ms"], got["p95_latency_ms"], got["sla_violations"]) == (583.33, 3000.0, 0)
    assert got["window_trends"]["hate_count"] == 6
    later = S.kpi_snapshot(posts, T0 + dt.timedelta(seconds=60)).first()
    assert (later["total_processed"], later["avg_latency_ms"], later["p95_latency_ms"]) == (6, 0.0, 0.0)


def test_recent_alerts_by_hand(spark):
    at = [T0 + dt.timedelta(seconds=s) for s in range(3)]
    bursts = spark.createDataFrame([(at[0], 5), (at[2], 9)], "detected_at timestamp, total_toxic bigint")
    late = spark.createDataFrame([(at[1], 2500.0, None), (at[0], 4000.0, "p")], "timestamp timestamp, latency_ms double, post_id string")
    got = S.recent_alerts(bursts, late, n=1).orderBy("alert_type").drop("alert_time").collect()
    assert [tuple(r) for r in got] == [("BURST_DETECTED", 1, 9, None, None), ("SLA_VIOLATION", 1, None, 2500.0, None)]


def test_report_digest_by_hand(spark):
    keywords = spark.range(1).selectExpr(
        "3L AS hate_docs", "transform(sequence(1, 20), i -> struct(concat('w', i) AS word, CAST(30 - i AS bigint) AS count)) AS top_hate_keywords")
    graph = spark.range(1).selectExpr(
        "array('a', 'b', 'c') AS nodes", "transform(sequence(1, 9), i -> struct('a' AS word1, 'b' AS word2, CAST(i AS bigint) AS count)) AS edges")
    got = S.report_digest(None, keywords, graph, None, None).first()
    assert (got["reports_ran"], got["hate_docs"], got["n_nodes"], got["n_edges"]) == (2, 3, 3, 9)
    assert [k["word"] for k in got["keywords"]] == [f"w{i}" for i in range(1, 19)]
    assert [e["count"] for e in got["top_edges"]] == list(range(1, 9))
    assert got["total_records"] is None and got["parties"] is None and got["top_risky"] is None
