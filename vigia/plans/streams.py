"""Streaming jobs run to completion over landed tables.

Each job reads the landed broker records (``wire_messages``) as a stream, processes everything
available (``availableNow``) with a fresh checkpoint and output folder below the work folder, and
returns the job's final result read back from its sink.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.operators import classify as C
from vigia.operators import monitor as M
from vigia.plans import inputs
from vigia.plans.monitors import latest_time
from vigia.schemas import CLASSIFIED_FIELDS
from vigia.session import apply_recommended, work_path
from vigia.sources import topics as TP
from vigia.sources.files import read_classified_files
from vigia.sources.fs import stream_path
from vigia.sources.tables import table_path
from vigia.streaming import jobs as J
from vigia.streaming import retention

ONCE = {"availableNow": True}


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _records(spark: SparkSession, root: str, run: str, topics=TP.RAW_TOPICS) -> DataFrame:
    return TP.read_topics(spark, topics, True, store=table_path(root, "wire_messages"),
                          checkpoint=f"{run}/source")


def _arriving(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A landed table as a stream of its files."""
    path = table_path(root, name)
    return spark.readStream.schema(spark.read.parquet(path).schema).parquet(stream_path(spark, path))


def _detector(spark: SparkSession, root: str, jsonl: bool = False) -> tuple[str, J.Sinks, str | None]:
    apply_recommended(spark)
    run = work_path(spark, "streams", "hate_detector", unique=True)
    sinks = J.Sinks(out=f"{run}/out", store=f"{run}/topics")
    files = f"{run}/classified_jsonl" if jsonl else None
    _run(J.hate_detector(spark, _records(spark, root, run), sinks, f"{run}/checkpoint",
                         jsonl=files, trigger=ONCE))
    return run, sinks, files


def read_raw_topics(spark: SparkSession, root: str) -> DataFrame:
    """Both raw topics read as one stream from earliest, landed exactly once as Parquet."""
    apply_recommended(spark)
    run = work_path(spark, "streams", "raw_topics", unique=True)
    _run(J.copy_records(_records(spark, root, run), f"{run}/records", f"{run}/checkpoint", ONCE))
    return spark.read.parquet(f"{run}/records")


def parse_raw_posts(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Raw messages decoded into typed posts.

    Values that are not JSON objects are written with a reason to the new folder ``quarantine``, by
    default one below the work folder.
    """
    apply_recommended(spark)
    records = spark.read.parquet(table_path(root, "wire_messages"))
    TP.quarantine(records).write.parquet(quarantine or work_path(spark, "quarantine", unique=True))
    return TP.parse_posts(records).drop("metadata")


def hate_detector_stream(spark: SparkSession, root: str) -> DataFrame:
    """The classification stream over the landed broker records, run to completion."""
    _, sinks, _ = _detector(spark, root)
    return J.read_table(spark, sinks, "classified").drop("batch")


def write_classified_files(spark: SparkSession, root: str) -> DataFrame:
    """The classified stream appended as JSON lines, read back without deduplication."""
    _, _, files = _detector(spark, root, jsonl=True)
    return read_classified_files(spark, files, deduplicate=False).select(*CLASSIFIED_FIELDS)


def trend_counter_stream(spark: SparkSession, root: str) -> DataFrame:
    """Sliding trends over the classified stream, run to completion."""
    run, sinks, _ = _detector(spark, root)
    trend_sinks = J.Sinks(out=f"{run}/trend_out", store=f"{run}/trend_topics")
    classified = J.classified_stream(spark, sinks, f"{run}/trend_source")
    _run(J.trend_counter(spark, classified, trend_sinks, f"{run}/trend_checkpoint", trigger=ONCE))
    return J.trends(spark, trend_sinks).select(
        "window_start", "window_end", "window_seconds", "hate_count", "terruco_count",
        "discrimination_count", "political_count", "total")


def burst_alert_stream(spark: SparkSession, root: str) -> DataFrame:
    """Burst alerts over the classified stream, run to completion."""
    run, sinks, _ = _detector(spark, root)
    burst_sinks = J.Sinks(out=f"{run}/burst_out", store=f"{run}/burst_topics")
    classified = J.classified_stream(spark, sinks, f"{run}/burst_source")
    _run(J.burst_detector(spark, classified, burst_sinks, f"{run}/burst_checkpoint", trigger=ONCE))
    return J.bursts(spark, burst_sinks).select(
        "type", "window_end", "hate_count", "terruco_count", "total_toxic", "threshold",
        "window_seconds", "detected_at")


def latency_monitor_stream(spark: SparkSession, root: str) -> DataFrame:
    """SLA alerts of the latency stream over every landed broker record."""
    apply_recommended(spark)
    run = work_path(spark, "streams", "latency_monitor", unique=True)
    sinks = J.Sinks(out=f"{run}/out", store=f"{run}/topics")
    _run(J.latency_monitor(spark, _records(spark, root, run), sinks, f"{run}/checkpoint",
                           trigger=ONCE))
    return J.read_table(spark, sinks, "sla_alerts").drop("batch")


def topic_classifier_stream(spark: SparkSession, root: str) -> DataFrame:
    """Topic events of the topic stream over the landed broker records."""
    apply_recommended(spark)
    run = work_path(spark, "streams", "topic_classifier", unique=True)
    sinks = J.Sinks(out=f"{run}/out", store=f"{run}/topics")
    _run(J.topic_classifier(spark, _records(spark, root, run), sinks, f"{run}/checkpoint",
                            trigger=ONCE))
    return J.read_table(spark, sinks, "topic_events").drop("batch")


def publish_posts(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Publish raw posts to their topics as records (topic, key, JSON value), and read them back from there."""
    apply_recommended(spark)
    folder = store or work_path(spark, "topics", unique=True)
    TP.publish(TP.post_records(spark.read.parquet(table_path(root, "raw_posts"))), store=folder)
    return TP.read_topics_bounded(spark, TP.RAW_TOPICS, store=folder).select("topic", "msg_key", "value")


def live_collection_stream(spark: SparkSession, root: str) -> DataFrame:
    """Statuses, comments and chat messages published to the raw topics as they arrive, each known id once."""
    apply_recommended(spark)
    run = work_path(spark, "streams", "collection", unique=True)
    sinks = J.Sinks(out=f"{run}/out", store=f"{run}/topics")
    sources = [_arriving(spark, root, name) for name in ("mastodon_statuses", "reddit_pages", "chat_lines")]
    _run(J.collect_posts(*sources, sinks, f"{run}/checkpoint", ONCE))
    return J.read_table(spark, sinks, "collected").drop("batch")


def dedup_stream(spark: SparkSession, root: str) -> DataFrame:
    """Raw posts as they arrive, each known id once across the whole stream history."""
    apply_recommended(spark)
    run = work_path(spark, "streams", "deduplicated", unique=True)
    posts = _arriving(spark, root, "raw_posts").select(
        "post_id", "text", "source", "author", "timestamp", "topic", "kafka_partition", "kafka_offset", "broker_ts")
    sinks = J.Sinks(out=f"{run}/out")
    _run(J.deduplicate(posts, sinks, f"{run}/checkpoint", trigger=ONCE))
    return J.read_table(spark, sinks, "deduplicated").drop("batch")


def expire_stream_outputs(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Trim the stored monitor outputs to their lifetimes and lengths; returns what is left of each.

    The outputs are those of all posts up to ``as_of``, by default the newest one.
    """
    posts = inputs.posts(spark, root)
    at = as_of or latest_time(posts)
    sinks = J.Sinks(out=work_path(spark, "streams", "outputs", unique=True))
    path = sinks.table("posts")
    M.with_latency(M.flagged(posts.filter(F.col("broker_ts") <= F.lit(at)))).drop("cleaned", "folded").write.parquet(path)
    flagged = spark.read.parquet(path)

    def with_latest(rows: DataFrame, unit: str) -> DataFrame:
        start = f"{unit}_start"
        return rows.join(flagged.groupBy(F.date_trunc(unit, "processed_at").alias(start)).agg(F.max("processed_at").alias("latest")), start)

    outputs = {
        "rates_per_second": with_latest(M.rates_per_second(flagged), "second"),
        "throughput_per_minute": with_latest(M.throughput_per_minute(flagged), "minute"),
        "sliding_trends": M.sliding_trends(flagged), "burst_alerts": M.burst_alerts(flagged), "sla_alerts": M.sla_alerts(flagged),
        "live_feed": M.live_feed(flagged), "recent_by_topic": M.recent_by_topic(C.classify_topics(flagged)),
    }
    J.run_together([lambda name=name, rows=rows: J.write_batch(rows, sinks.table(name), 0) for name, rows in outputs.items()])
    retention.expire(spark, sinks, at, unsettled=0)
    return retention.contents(spark, sinks)
