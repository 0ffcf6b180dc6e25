"""Collecting posts across restarts, and trimming stream outputs while a stream writes them."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from vigia.operators import classify as C
from vigia.operators import ingest as I
from vigia.operators import monitor as M
from vigia.plans import  streams
from vigia.sources import topics as TP
from vigia.sources.tables import read_table
from vigia.streaming import jobs as J
from vigia.streaming import retention

ONCE = {"availableNow": True}


def test_collection_sends_nothing_twice_across_restarts(spark, odd, scratch_dir):
    """Each half of the tables arrives with copies of the other half, before and after a restart."""
    names = ("mastodon_statuses", "reddit_pages", "chat_lines")
    tables = {n: read_table(spark, odd, n) for n in names}
    sinks = J.Sinks(out=f"{scratch_dir}/out", store=f"{scratch_dir}/topics")
    for half in (0, 1):
        for name, table in tables.items():
            part = table if name != "chat_lines" else table.filter(F.pmod(F.xxhash64("line", "received_at"), F.lit(2)) == half)
            part.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/{name}")
        arriving = [spark.readStream.schema(tables[n].schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch_dir}/{n}") for n in names]
        J.collect_posts(*arriving, sinks, f"{scratch_dir}/checkpoint", ONCE).awaitTermination()
    sent = TP.read_topics_bounded(spark, TP.RAW_TOPICS, store=sinks.store)
    decoded = {(r.source, r.post_id, r.text, r.author) for r in TP.parse_posts(sent).collect()}
    table = J.read_table(spark, sinks, "collected").collect()
    assert {(r.source, json.loads(r.value)["post_id"], r.text, r.author) for r in table} == decoded and len(table) == sent.count()
    statuses = [r.msg_key for r in table if r.source == "mastodon"]
    assert sorted(statuses) == sorted(r.post_id for r in I.mastodon_to_posts(tables["mastodon_statuses"]).collect())
    assert sum(r.source == "twitch" for r in table) == I.chat_to_posts(tables["chat_lines"]).count()
    comments = [r.msg_key for r in table if r.source == "reddit"]
    named = {r.id for r in I.qualifying_comments(tables["reddit_pages"]).select("id").collect() if r.id}
    assert len(comments) == len(set(comments)) and named <= set(comments)
    assert all(r.msg_key is None for r in table if r.source == "twitch")


def test_outputs_are_put_together_while_the_stream_goes_on(spark, odd, scratch_dir):
    records = read_table(spark, odd, "wire_messages").filter(F.col("topic").isin(*TP.RAW_TOPICS))
    sinks, store = J.Sinks(out=f"{scratch_dir}/out"), f"{scratch_dir}/store"
    newest = records.agg(F.max("broker_ts")).first()[0].replace(tzinfo=dt.timezone.utc)
    for part in range(4):
        records.filter(F.pmod(F.xxhash64("value"), F.lit(4)) == part).coalesce(1).write.mode("append").parquet(store)
        source = TP.read_topics(spark, TP.RAW_TOPICS, True, store=store, checkpoint=f"{scratch_dir}/source")
        J.hate_detector(spark, source, sinks, f"{scratch_dir}/checkpoint", trigger=ONCE).awaitTermination()
        if part:
            found = retention.expire(spark, sinks, newest)
            assert {"running_totals", "live_feed", "rates_per_second"} <= set(found)
    flagged = M.flagged(TP.parse_posts(records))
    assert J.running_totals(spark, sinks).collect() == M.running_totals(flagged).collect()
    volume = J.summed(spark, sinks, "volume_by_provenance", ["dimension", "value"])
    assert {tuple(r) for r in volume.collect()} == {tuple(r) for r in M.volume_by_provenance(flagged).collect()}
    times = [[r.processed_at for r in feed.collect()] for feed in (J.live_feed(spark, sinks), M.live_feed(flagged))]
    assert sorted(times[0]) == sorted(times[1])
    path = sinks.table("running_totals")
    assert len(retention.superseded_batches(spark, path)) == 3 + 2
    # Only the compacted folder and the newest batch are read.
    assert len(J.read_batches(spark, path).inputFiles()) == 2


def test_outputs_keep_their_lifetimes_and_lengths(spark, odd, scratch_dir):
    left = {r.output: r for r in streams.expire_stream_outputs(spark, odd).collect()}
    raw = read_table(spark, odd, "raw_posts")
    flagged = M.with_latency(M.flagged(raw)).cache()
    now = raw.agg(F.max("broker_ts")).first()[0]
    seconds = {t.replace(microsecond=0) for (t,) in raw.select("broker_ts").collect() if t > now - dt.timedelta(seconds=400)}
    assert (left["rates_per_second"].kept, left["rates_per_second"].oldest) == (len(seconds), min(seconds))
    ends = sorted((r.window_end for r in M.sliding_trends(flagged).collect() if r.window_end <= now), reverse=True)[:12]
    assert (left["sliding_trends"].kept, left["sliding_trends"].oldest, left["sliding_trends"].newest) == (len(ends), ends[-1], ends[0])
    late = sorted((r.timestamp for r in M.sla_alerts(flagged).collect()), reverse=True)[:50]
    assert (left["sla_alerts"].kept, left["sla_alerts"].oldest) == (len(late), late[-1])
    recent = M.recent_by_topic(C.classify_topics(flagged)).count()
    assert left["recent_by_topic"].kept == recent


def test_a_second_trim_removes_nothing(spark, scratch_dir):
    sinks, now = J.Sinks(out=scratch_dir), dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)
    for batch_id in range(3):
        rows = spark.range(60).select(F.lit("SLA_VIOLATION").alias("type"), (F.lit(now) - F.make_dt_interval(secs=F.col("id") * 3 + batch_id)).alias("timestamp"))
        J.write_batch(rows, sinks.table("sla_alerts"), batch_id)
    retention.expire(spark, sinks, now, unsettled=0)
    first = retention.contents(spark, sinks).collect()
    retention.expire(spark, sinks, now, unsettled=0)
    assert first == retention.contents(spark, sinks).collect() and [(r.output, r.kept) for r in first] == [("sla_alerts", 50)]
    assert retention.expire(spark, J.Sinks(out=f"{scratch_dir}/nothing"), now) == []


def test_served_values_and_lists_expire(spark, scratch_dir):
    """Six batches of toxic posts, a minute apart: state, lists and values stay small, and values die."""
    start = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)
    sinks, store = J.Sinks(out=f"{scratch_dir}/out"), f"{scratch_dir}/store"
    for minute in range(6):
        # Posts made up for the test.
        rows = [(start + dt.timedelta(minutes=minute, seconds=i % 50), start + dt.timedelta(minutes=minute, seconds=i % 50 - 3)) for i in range(60)]
        spark.createDataFrame(rows, "processed_at timestamp, sent timestamp").selectExpr(
            "'classified-hate' AS topic", "0 AS kafka_partition", "unix_micros(processed_at) AS kafka_offset", "processed_at AS broker_ts", "CAST(NULL AS string) AS msg_key",
            """to_json(struct('p' AS post_id, true AS is_hate_speech, date_format(processed_at, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX") AS processed_at,
                              date_format(sent, "yyyy-MM-dd'T'HH:mm:ssXXX") AS timestamp)) AS value""").coalesce(1).write.mode("append").parquet(store)
        for name, job, decode in (("trend", J.trend_counter, True), ("burst", J.burst_detector, True), ("latency", J.latency_monitor, False)):
            source = TP.read_topics(spark, [TP.CLASSIFIED_TOPIC], True, store=store, checkpoint=f"{scratch_dir}/{name}_source")
            job(spark, J.decode_classified(source) if decode else source, sinks, f"{scratch_dir}/{name}", trigger=ONCE).awaitTermination()
    end = start + dt.timedelta(minutes=6)
    alive = {r.kind: json.loads(r.value) for r in J.served_values(spark, sinks, end).collect()}
    assert set(alive) >= {"latency", "trend", "burst"} and alive["latency"]["last_latency_ms"] == 3000
    assert {r.kind for r in J.served_values(spark, sinks, end + dt.timedelta(seconds=200)).collect()} == {"burst"} | ({"peak"} & set(alive))
    assert J.served_values(spark, sinks, end + dt.timedelta(hours=1)).isEmpty()
    late = J.newest_batch(spark, sinks.table("recent_sla_alerts"))
    assert late.count() == 50 and late.agg(F.min("timestamp")).first()[0].replace(tzinfo=dt.timezone.utc) >= start + dt.timedelta(minutes=5)
    assert J.newest_batch(spark, sinks.table("recent_bursts")).count() == J.bursts(spark, sinks).count() == 12
    assert len(retention.superseded_batches(spark, sinks.table("burst_state"))) == 4
