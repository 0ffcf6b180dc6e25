"""Structured Streaming jobs built from the batch operators.

Every job writes its outputs from ``foreachBatch`` into per-micro-batch partitions
(``.../batch=<id>``) with dynamic partition overwrite. A micro-batch that is replayed after a failure
has the same id and the same input (offsets are in the checkpoint), so it replaces its own partial
output: restarts neither lose nor duplicate records. Running figures (counters, per-second rates,
capped lists) are kept as per-batch partial results and combined on read, which stays cheap because
each partial result is already aggregated.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vigia.functions.timefn import latency_us, parse_event_time, us_to_ms
from vigia.lexicon import DEFAULT, Lexicon
from vigia.operators import classify as C
from vigia.operators import ingest as I
from vigia.operators import monitor as M
from vigia.operators.common import explode_present, top_n, top_n_per_group
from vigia.operators.corpus import corpus_replay
from vigia.operators.ingest import new_id
from vigia.schemas import CLASSIFIED_FIELDS
from vigia.sources import topics as TP
from vigia.sources.files import decode_classified, write_jsonl
from vigia.sources.fs import exists, list_names, move_new, read_small_text, write_small_text

RECORD_COLUMNS = ("topic", "kafka_partition", "kafka_offset")


@dataclass(frozen=True)
class Sinks:
    """Where a job writes: its output tables, and the topics it publishes to."""

    out: str
    bootstrap: str | None = None
    store: str | None = None

    def table(self, name: str) -> str:
        return f"{self.out.rstrip('/')}/{name}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace this micro-batch's partition of the table at ``path``.

    The table's schema is kept in ``_schema.json`` beside the data, so a table whose batches were
    all empty still reads back with its columns.
    """
    staged = df.withColumn("batch", F.lit(int(batch_id)).cast("long"))
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(path))
    write_small_text(df.sparkSession, f"{path}/_schema.json", staged.schema.json())


def compacted(spark: SparkSession, path: str) -> tuple[str | None, int]:
    """The folder that stands in for the first batches of a table, and the last of those batches."""
    names = sorted(n for n in list_names(spark, f"{path}_compacted/_versions") if n.endswith(".json"))
    if not names:
        return None, -1
    newest = json.loads(read_small_text(spark, f"{path}_compacted/_versions/{names[-1]}"))
    return newest["folder"], newest["upto"]


def name_compacted(spark: SparkSession, path: str, folder: str, upto: int) -> None:
    """Let ``folder`` stand in for all batches up to ``upto``."""
    versions = f"{path}_compacted/_versions"
    draft = f"{versions}/_{folder.rsplit('/', 1)[-1]}"
    write_small_text(spark, draft, json.dumps({"folder": folder, "upto": upto}))
    count = sum(n.endswith(".json") and not n.startswith("_") for n in list_names(spark, versions))
    move_new(spark, draft, f"{versions}/{count:012d}.json")


def read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """All batches of a table written by :func:`write_batch` (None when it was never written).

    Batches that were put together are read from their common folder, and only the later ones one by one.
    """
    text = read_small_text(spark, f"{path}/_schema.json")
    if text is None:
        return None
    reader = spark.read.schema(T.StructType.fromJson(json.loads(text)))
    folder, upto = compacted(spark, path)
    if folder is None:
        return reader.parquet(path)
    later = [f"{path}/{n}" for n in list_names(spark, path) if n.startswith("batch=") and int(n.removeprefix("batch=")) > upto]
    return reader.parquet(folder).unionByName(reader.option("basePath", path).parquet(*later)) if later else reader.parquet(folder)


def read_batch(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """One batch of a table written by :func:`write_batch` (None when it has no rows). Only that batch's
    files are listed and read, however many there are."""
    part = f"{path}/batch={int(batch_id)}"
    if not exists(spark, part):
        return None
    schema = T.StructType.fromJson(json.loads(read_small_text(spark, f"{path}/_schema.json")))
    return spark.read.schema(T.StructType([f for f in schema if f.name != "batch"])).parquet(part)


def read_table(spark: SparkSession, sinks: Sinks, name: str) -> DataFrame:
    """A job output table, every batch; fails when the job never wrote it."""
    df = read_batches(spark, sinks.table(name))
    if df is None:
        raise FileNotFoundError(f"table {name} was never written below {sinks.out}")
    return df


def carry(spark: SparkSession, path: str, batch_id: int, new: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """State that goes from batch to batch: what ``keep`` leaves of the last batch's state and the ``new`` rows.

    Only the batch before is read, however many there were. Batch ids are consecutive, and a batch that is replayed
    finds the same state and writes the same one.
    """
    before = read_batch(spark, path, batch_id - 1)
    write_batch(keep(new if before is None else before.unionByName(new)), path, batch_id)
    after = read_batch(spark, path, batch_id)
    return new.limit(0) if after is None else after


def newest_batch(spark: SparkSession, path: str) -> DataFrame | None:
    """The latest batch of a table, such as the current state of :func:`carry`."""
    ids = [int(n.removeprefix("batch=")) for n in list_names(spark, path) if n.startswith("batch=")]
    return read_batch(spark, path, max(ids)) if ids else None


#: Seconds for which the newest value of each kind is served.
LIFETIMES = {"latency": 60, "trend": 120, "peak": 300, "burst": 300}
#: Alerts of each kind that are kept for display.
ALERTS_KEPT = 50


def _serve(spark: SparkSession, sinks: Sinks, batch_id: int, kind: str, rows: DataFrame, time_col: str) -> None:
    """Store the newest of ``rows`` as the current value of ``kind``, with the end of its lifetime."""
    value = rows.select(TP.json_value(rows.columns).alias("value"), F.col(time_col).alias("updated_at")).withColumn(
        "expires_at", F.col("updated_at") + F.make_dt_interval(secs=F.lit(LIFETIMES[kind])))
    carry(spark, sinks.table(f"served_{kind}"), batch_id, value, lambda held: held.orderBy(F.desc("updated_at"), "value").limit(1))


def served_values(spark: SparkSession, sinks: Sinks, as_of: dt.datetime) -> DataFrame:
    """What a dashboard may show at ``as_of``: ``kind``, JSON ``value``, ``updated_at`` and ``expires_at`` of values still alive."""
    found = None
    for kind in LIFETIMES:
        held = newest_batch(spark, sinks.table(f"served_{kind}"))
        if held is not None:
            held = held.select(F.lit(kind).alias("kind"), "*").filter(F.col("expires_at") > F.lit(as_of))
            found = held if found is None else found.union(held)
    empty = "kind string, value string, updated_at timestamp, expires_at timestamp"
    return spark.createDataFrame([], empty) if found is None else found


def _list_alerts(spark: SparkSession, sinks: Sinks, batch_id: int, name: str, alerts: DataFrame, time_col: str) -> None:
    """Keep the newest alerts in the table ``name``."""
    carry(spark, sinks.table(name), batch_id, alerts, lambda held: held.orderBy(F.desc(time_col)).limit(ALERTS_KEPT))


def run_together(tasks: list[Callable[[], None]]) -> None:
    """Run independent Spark writes as concurrent jobs; the first failure is raised."""
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        for future in [pool.submit(task) for task in tasks]:
            future.result()


def start(df: DataFrame, name: str, checkpoint: str, handler: Callable[[DataFrame, int], None],
          trigger: dict | None = None, output_mode: str = "append") -> StreamingQuery:
    writer = (df.writeStream.queryName(name).option("checkpointLocation", checkpoint)
              .outputMode(output_mode).foreachBatch(handler))
    writer = writer.trigger(**(trigger or {"processingTime": "30 seconds"}))
    return writer.start()


def _publish(df: DataFrame, topic: str, sinks: Sinks, batch_id: int, key: str | None = None,
             also: DataFrame | None = None) -> None:
    """Publish a micro-batch's rows as JSON, those of ``also`` with them: a batch writes a topic once."""
    if not (sinks.bootstrap or sinks.store):
        return
    parts = [part.select(F.lit(topic).alias("topic"), (F.col(key) if key else F.lit(None)).cast("string").alias("msg_key"),
                         TP.json_value([c for c in part.columns if c != "batch"]).alias("value"))
             for part in (df, also) if part is not None]
    TP.publish(parts[0] if also is None else parts[0].union(parts[1]), sinks.bootstrap, sinks.store, batch_id)


# ---------------------------------------------------------------------------------------------
# Job 1: classify every raw post
# ---------------------------------------------------------------------------------------------

def processing_time(clock: str = "broker"):
    """The processing time of a record: its broker time (replayable) or the wall clock."""
    return F.col("broker_ts") if clock == "broker" else F.current_timestamp()


def classified_from_scored(scored: DataFrame, clock: str = "broker") -> DataFrame:
    """Classified records from :func:`vigia.operators.classify.with_scores` output: the post, its
    analysis, ``processed_at`` and ``latency_ms`` (0 without a readable send time).

    ``clock='broker'`` takes the broker time as processing time (replayable); ``'wall'`` the clock.
    """
    timed = scored if "processed_at" in scored.columns else scored.withColumn(
        "processed_at", processing_time(clock))
    event = parse_event_time(F.col("timestamp"))
    latency = us_to_ms(latency_us(F.col("processed_at"), event))
    return timed.select(*RECORD_COLUMNS, "post_id", "source", "origin", "author", "text",
                        *C.analysis_columns(), "timestamp", "processed_at", latency.alias("latency_ms"))


def classify_records(posts: DataFrame, lexicon: Lexicon = DEFAULT, clock: str = "broker") -> DataFrame:
    """Classify parsed raw posts into classified records."""
    return classified_from_scored(C.with_scores(posts, lexicon), clock)


def hate_detector(spark: SparkSession, records: DataFrame, sinks: Sinks, checkpoint: str,
                  lexicon: Lexicon = DEFAULT, jsonl: str | None = None, clock: str = "broker",
                  feed_size: int = 100, trigger: dict | None = None) -> StreamingQuery:
    """Read raw records, quarantine bad values, classify every post and publish the records.

    Per micro-batch it also writes partial counters, provenance volumes, per-minute throughput,
    per-second rates and live-feed candidates, and optionally appends the records as JSON lines
    (files become visible only when the batch commits).
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        scored = C.flags(C.with_scores(TP.parse_posts(batch), lexicon)).withColumn(
            "processed_at", processing_time(clock)).persist()
        classified = classified_from_scored(scored, clock)
        # The first write classifies the batch and fills the cache; the other outputs only read
        # the cached rows and are written together.
        write_batch(classified, sinks.table("classified"), batch_id)
        writes = [
            lambda: write_batch(TP.quarantine(batch), sinks.table("quarantine"), batch_id),
            lambda: _publish(classified.select(*CLASSIFIED_FIELDS), TP.CLASSIFIED_TOPIC, sinks,
                             batch_id),
            lambda: write_batch(M.running_totals(scored), sinks.table("running_totals"), batch_id),
            lambda: write_batch(M.volume_by_provenance(scored), sinks.table("volume_by_provenance"),
                                batch_id),
            lambda: write_batch(M.throughput_per_minute(scored), sinks.table("throughput_per_minute"),
                                batch_id),
            lambda: write_batch(M.rates_per_second(scored), sinks.table("rates_per_second"), batch_id),
            lambda: write_batch(M.live_feed(scored, feed_size), sinks.table("live_feed"), batch_id),
        ]
        if jsonl:
            writes.append(lambda: write_jsonl(classified.select(*CLASSIFIED_FIELDS),
                                              f"{jsonl.rstrip('/')}/batch={int(batch_id)}",
                                              mode="overwrite"))
        run_together(writes)
        scored.unpersist()
        batch.unpersist()

    return start(records, "hate_detector", checkpoint, handle, trigger)


def running_totals(spark: SparkSession, sinks: Sinks) -> DataFrame:
    parts = read_table(spark, sinks, "running_totals")
    return parts.agg(*[F.sum(c).cast("long").alias(c)
                       for c in ("processed", "hate", "terruco", "discrimination")])


def summed(spark: SparkSession, sinks: Sinks, name: str, keys: list[str]) -> DataFrame:
    """Combine the per-batch partial counts of table ``name`` by ``keys``."""
    parts = read_table(spark, sinks, name).drop("batch")
    values = [c for c in parts.columns if c not in keys]
    return parts.groupBy(*keys).agg(*[F.sum(c).cast("long").alias(c) for c in values])


def live_feed(spark: SparkSession, sinks: Sinks, n: int = 100) -> DataFrame:
    """The newest ``n`` feed candidates over all batches (each batch kept at most ``n``)."""
    parts = read_table(spark, sinks, "live_feed").drop("batch", "rank")
    return top_n(parts, [F.col("processed_at").desc()], n)


# ---------------------------------------------------------------------------------------------
# Job 2 and 4: windowed trends and bursts over the classified stream
# ---------------------------------------------------------------------------------------------

def classified_stream(spark: SparkSession, sinks_in: Sinks, checkpoint: str,
                      from_earliest: bool = True) -> DataFrame:
    """The classified topic as a stream of typed records; values that are not JSON are skipped."""
    records = TP.read_topics(spark, [TP.CLASSIFIED_TOPIC], from_earliest, sinks_in.bootstrap,
                             sinks_in.store, checkpoint)
    return decode_classified(records)


def _flags(classified: DataFrame) -> DataFrame:
    """The processing time and the four monitor flags of classified records."""
    return classified.select(
        "processed_at",
        F.coalesce(F.col("is_hate_speech"), F.lit(False)).alias("is_hate_speech"),
        F.coalesce(F.col("is_terruco"), F.lit(False)).alias("is_terruco"),
        (F.coalesce(F.size("discrimination_types"), F.lit(0)) > 0).alias("is_discrimination"),
        (F.coalesce(F.col("political_classification.polarization_index"), F.lit(0.0)) > 0.3).alias("is_political"))


def trend_counter(spark: SparkSession, classified: DataFrame, sinks: Sinks, checkpoint: str,
                  size_s: int = 60, slide_s: int = 10, look_back_s: int = 3600, lifetime_s: int = 86_400,
                  trigger: dict | None = None) -> StreamingQuery:
    """Sliding flag trends with peak alerts.

    Each batch writes its own counts per ``slide_s`` bucket, and :func:`trends` and :func:`peaks` add them up
    on read, so a record counts however late it comes. The batch also publishes the windows it changed,
    and the peaks among them as seen over the last ``look_back_s``. For that it carries the counts of recent buckets along;
    those that no record has touched for ``lifetime_s`` expire. The newest window and peak are served for a while.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(M.slide_counts(_flags(batch), slide_s), sinks.table("trend_counts"), batch_id)
        own = read_batch(spark, sinks.table("trend_counts"), batch_id)
        new = _no_rows(spark, M.slide_counts(_flags(batch), slide_s)) if own is None else own
        counts = carry(spark, sinks.table("trend_state"), batch_id, _touched_now(new), lambda held: _alive(held, ["bucket"], lifetime_s))
        first, last = new.agg(F.min("bucket"), F.max("bucket")).first()
        if first is None:
            return
        span = size_s * 1_000_000
        near = counts.filter(F.col("bucket").between(first - span - look_back_s * 1_000_000, last + span))
        recent = M.trends_from_counts(near, size_s, slide_s)
        changed = (F.unix_micros("window_end") > first) & (F.unix_micros("window_start") <= last)
        at = F.unix_micros("detected_at")
        found = M.detect_peaks(recent).filter((at > first) & (at <= last + span))
        _publish(recent.filter(changed), TP.METRICS_TOPIC, sinks, batch_id, also=found)
        _serve(spark, sinks, batch_id, "trend", recent, "window_end")
        _serve(spark, sinks, batch_id, "peak", found, "detected_at")

    return start(classified, "trend_counter", checkpoint, handle, trigger)


def _no_rows(spark: SparkSession, like: DataFrame) -> DataFrame:
    return spark.createDataFrame([], like.schema)


def _touched_now(counts: DataFrame) -> DataFrame:
    return counts.withColumn("touched", F.lit(dt.datetime.now(dt.timezone.utc)))


def _alive(held: DataFrame, keys: list[str], lifetime_s: int) -> DataFrame:
    """Counts added up by ``keys``, without those that nothing has touched for ``lifetime_s``."""
    values = [c for c in held.columns if c not in (*keys, "touched")]
    summed_up = held.groupBy(*keys).agg(*[F.sum(c).cast("long").alias(c) for c in values], F.max("touched").alias("touched"))
    oldest = dt.datetime.now(dt.timezone.utc) - dt.timedelta(seconds=lifetime_s)
    return summed_up.filter(F.col("touched") > F.lit(oldest))


def trends(spark: SparkSession, sinks: Sinks, size_s: int = 60, slide_s: int = 10) -> DataFrame:
    """All trend windows of the records processed so far."""
    return M.trends_from_counts(read_table(spark, sinks, "trend_counts"), size_s, slide_s)


def peaks(spark: SparkSession, sinks: Sinks, size_s: int = 60, slide_s: int = 10) -> DataFrame:
    """All peaks among the trend windows of the records processed so far."""
    return M.detect_peaks(trends(spark, sinks, size_s, slide_s))


def _burst_sums(counts: DataFrame) -> DataFrame:
    return counts.groupBy("w").agg(F.sum("hate_count").alias("hate_count"), F.sum("terruco_count").alias("terruco_count"))


def burst_detector(spark: SparkSession, classified: DataFrame, sinks: Sinks, checkpoint: str,
                   size_s: int = 30, threshold: int = 5, lifetime_s: int = 86_400, trigger: dict | None = None) -> StreamingQuery:
    """Tumbling-window burst alerts.

    Each batch writes its own counts per window; :func:`bursts` adds them up. A window is published once, by the batch whose
    records lift it to the threshold. The batches carry the counts of recent windows along; a window that no record has
    touched for ``lifetime_s`` is forgotten. ``recent_bursts`` has the newest alerts, and the newest of all is served for a while.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(M.burst_windows(_flags(batch), size_s), sinks.table("burst_counts"), batch_id)
        own = read_batch(spark, sinks.table("burst_counts"), batch_id)
        new = _no_rows(spark, M.burst_windows(_flags(batch), size_s)) if own is None else own
        before = read_batch(spark, sinks.table("burst_state"), batch_id - 1)
        counts = carry(spark, sinks.table("burst_state"), batch_id, _touched_now(new), lambda held: _alive(held, ["w"], lifetime_s))
        alerts = M.alerts_from_windows(counts.join(new.select("w"), "w", "left_semi"), size_s, threshold)
        if before is not None:
            alerts = alerts.join(M.alerts_from_windows(before, size_s, threshold).select("window_end"), "window_end", "left_anti")
        _publish(alerts, TP.ALERTS_TOPIC, sinks, batch_id)
        _list_alerts(spark, sinks, batch_id, "recent_bursts", alerts, "window_end")
        _serve(spark, sinks, batch_id, "burst", alerts, "detected_at")

    return start(classified, "burst_detector", checkpoint, handle, trigger)


def bursts(spark: SparkSession, sinks: Sinks, size_s: int = 30, threshold: int = 5) -> DataFrame:
    """The alert of every burst window of the records processed so far."""
    return M.alerts_from_windows(_burst_sums(read_table(spark, sinks, "burst_counts")), size_s, threshold)


# ---------------------------------------------------------------------------------------------
# Job 3: latency and SLA alerts over every raw record
# ---------------------------------------------------------------------------------------------

def record_latency(records: DataFrame) -> DataFrame:
    """Latency of every broker record (malformed values count, with latency 0)."""
    v = TP.parse_whole_json(F.col("value"))
    ts = F.try_variant_get(v, "$.timestamp", "string")
    pid = F.coalesce(F.try_variant_get(v, "$.post_id", "string"), F.lit(""))
    event = parse_event_time(ts)
    return records.select(*RECORD_COLUMNS, "broker_ts", pid.alias("post_id"),
                          latency_us(F.col("broker_ts"), event).alias("latency_us"))


def latency_monitor(spark: SparkSession, records: DataFrame, sinks: Sinks, checkpoint: str,
                    sla_ms: int = 2000, last: int = 1000, small: int = 20,
                    trigger: dict | None = None) -> StreamingQuery:
    """SLA alerts per record above ``sla_ms`` and, per micro-batch, the latency snapshot of the
    batch's last event. The state carried between batches is the last ``last`` latencies and two
    counters, so it never grows."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        lat = record_latency(batch).persist()
        alerts = lat.filter(F.col("latency_us") > sla_ms * 1000).select(
            F.lit("SLA_VIOLATION").alias("type"), us_to_ms(F.col("latency_us")).alias("latency_ms"),
            F.lit(sla_ms).cast("long").alias("sla_ms"), "post_id",
            F.col("broker_ts").alias("timestamp"))
        write_batch(alerts, sinks.table("sla_alerts"), batch_id)
        _publish(alerts, TP.ALERTS_TOPIC, sinks, batch_id)
        _list_alerts(spark, sinks, batch_id, "recent_sla_alerts", alerts, "timestamp")
        # Batch ids are consecutive, and every batch after the first event writes a state.
        state = read_batch(spark, sinks.table("latency_state"), batch_id - 1)
        order = ["broker_ts", "kafka_partition", "kafka_offset"]
        window_cols = [*order, "latency_us"]
        counters = lat.agg(F.count(F.lit(1)).alias("n"),
                           F.count_if(F.col("latency_us") > sla_ms * 1000).alias("v")).first()
        processed, violations = int(counters["n"]), int(counters["v"])
        pool = lat.select(*window_cols)
        if state is not None:
            head = state.select("processed", "violations").first()
            processed += int(head["processed"])
            violations += int(head["violations"])
            pool = pool.unionByName(state.select(*window_cols))
        kept = pool.orderBy(*[F.col(c).desc() for c in order]).limit(last).persist()
        snap = kept.agg(
            F.count(F.lit(1)).alias("w"), F.sum("latency_us").alias("s"),
            F.sort_array(F.collect_list("latency_us")).alias("sorted"),
            F.max_by("latency_us", F.struct(*order)).alias("cur"),
            F.max("broker_ts").alias("updated_at"))
        w = F.col("w")
        p95 = F.when(w <= small, F.col("cur")).otherwise(
            F.get(F.col("sorted"), F.call_function("div", w * 95, F.lit(100)).cast("int")))
        viol_before = F.lit(violations) - F.when(F.col("cur") > sla_ms * 1000, 1).otherwise(0)
        snapshot = snap.select(
            us_to_ms(F.call_function("div", F.col("s"), w)).alias("avg_latency_ms"),
            us_to_ms(p95).alias("p95_latency_ms"), us_to_ms(F.col("cur")).alias("last_latency_ms"),
            viol_before.cast("long").alias("sla_violations"),
            F.lit(processed).cast("long").alias("processed"), "updated_at")
        write_batch(snapshot, sinks.table("latency_snapshot"), batch_id)
        _serve(spark, sinks, batch_id, "latency", snapshot, "updated_at")
        write_batch(kept.select(*window_cols, F.lit(processed).cast("long").alias("processed"),
                                F.lit(violations).cast("long").alias("violations")),
                    sinks.table("latency_state"), batch_id)
        kept.unpersist()
        lat.unpersist()

    return start(records, "latency_monitor", checkpoint, handle, trigger)


# ---------------------------------------------------------------------------------------------
# Job 5: topics of every raw post
# ---------------------------------------------------------------------------------------------

def topic_classifier(spark: SparkSession, records: DataFrame, sinks: Sinks, checkpoint: str,
                     lexicon: Lexicon = DEFAULT, recent: int = 20,
                     trigger: dict | None = None) -> StreamingQuery:
    """Topic events of every parsed post, partial topic counts and per-topic recent samples."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        posts = C.classify_topics(TP.parse_posts(batch), lexicon).persist()
        events = posts.select("post_id", "topics", F.col("broker_ts").alias("classified_at"))
        write_batch(events, sinks.table("topic_events"), batch_id)
        counts = explode_present(posts, F.col("topics"), "topic").groupBy("topic").agg(
            F.count(F.lit(1)).alias("posts"))
        run_together([
            lambda: write_batch(TP.quarantine(batch), sinks.table("quarantine"), batch_id),
            lambda: _publish(events, TP.METRICS_TOPIC, sinks, batch_id),
            lambda: write_batch(counts, sinks.table("topic_counts"), batch_id),
            lambda: write_batch(M.recent_by_topic(posts, recent, time_col="broker_ts"),
                                sinks.table("recent_by_topic"), batch_id),
        ])
        posts.unpersist()
        batch.unpersist()

    return start(records, "topic_classifier", checkpoint, handle, trigger)


def recent_by_topic(spark: SparkSession, sinks: Sinks, n: int = 20) -> DataFrame:
    parts = read_table(spark, sinks, "recent_by_topic").drop("batch", "rank")
    ranked = top_n_per_group(parts, ["topic"], [F.col("timestamp").desc()], n)
    return ranked.select("topic", "rank", "text", "source", "timestamp")


# ---------------------------------------------------------------------------------------------
# Plain record streams
# ---------------------------------------------------------------------------------------------

def copy_records(records: DataFrame, path: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Land a stream of records as Parquet files (the file sink commits each batch exactly once)."""
    writer = (records.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .option("path", path).outputMode("append"))
    return writer.trigger(**(trigger or {"processingTime": "30 seconds"})).start()


def dedup_stream(posts: DataFrame, key: str = "post_id") -> DataFrame:
    """Suppress posts whose non-empty key was already emitted, across the whole stream history.

    The seen keys live in the checkpointed state store; rows with a null or '' key pass.
    """
    keyed = posts.filter(F.col(key).isNotNull() & (F.col(key) != "")).dropDuplicates([key])
    return keyed.unionByName(posts.filter(F.col(key).isNull() | (F.col(key) == "")))


def deduplicate(posts: DataFrame, sinks: Sinks, checkpoint: str, key: str = "post_id",
                order: Sequence[str] = ("broker_ts", "kafka_partition", "kafka_offset"), trigger: dict | None = None) -> StreamingQuery:
    """As :func:`dedup_stream`, written to the table ``deduplicated``. Of posts with one key that arrive together the first
    in ``order`` passes.

    The checkpointed state keeps the first post of every key with the times of the first and last batch that held the key.
    Copies are combined before they are shuffled, so a key that repeats very often is no burden to one task.
    """
    others = [c for c in posts.columns if c != key]
    # The time stands still within a batch, and is the same when a batch is repeated.
    seen = posts.filter(F.col(key) != "").withColumn("_batch", F.current_timestamp()).groupBy(key).agg(
        F.min_by(F.struct(*others), F.struct(*order)).alias("_first"), F.min("_batch").alias("_since"), F.max("_batch").alias("_until"))
    new = seen.filter("_since = _until").select(key, "_first.*").select(posts.columns)
    once = new.unionByName(posts.filter(F.col(key).isNull() | (F.col(key) == "")))
    return start(once, "deduplicate", checkpoint, lambda batch, batch_id: write_batch(batch, sinks.table("deduplicated"), batch_id), trigger, "update")


def with_event_time(posts: DataFrame, delay: str = "5 seconds") -> DataFrame:
    """Attach the parsed send time as ``event_time`` and allow ``delay`` of disorder."""
    return posts.withColumn("event_time", parse_event_time(F.col("timestamp"))).withWatermark(
        "event_time", delay)


def ingest(spark: SparkSession, posts: DataFrame, sinks: Sinks, checkpoint: str, topic: str,
           key: str = "post_id", keyed: bool = True, trigger: dict | None = None) -> StreamingQuery:
    """Publish platform posts to their raw topic, each non-empty id at most once across restarts.

    The ids already sent live in the checkpointed state store (``dropDuplicates`` without a
    watermark keeps them for the life of the query); posts without id always pass and get a fresh one.
    Posts that are not ``keyed`` (chat lines, whose ids are always new) are published without key and
    keep no state.
    """
    once = dedup_stream(posts, key) if keyed else posts
    table = sinks.table(f"ingested_{topic}")

    def handle(batch: DataFrame, batch_id: int) -> None:
        named = F.when(F.col(key) != "", F.col(key)).otherwise(new_id())
        write_batch(batch.withColumn(key, named), table, batch_id)
        # Published from the table, so that both hold the same fresh ids.
        written = read_batches(spark, table).filter(F.col("batch") == batch_id).drop("batch", "topic")
        _publish(written, topic, sinks, batch_id, key=key if keyed else None)

    return start(once, f"ingest_{topic}", checkpoint, handle, trigger)


def collect_posts(statuses: DataFrame, pages: DataFrame, lines: DataFrame, sinks: Sinks, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Publish Mastodon statuses, Reddit comments and chat messages to the raw topics as they arrive, in one job.

    The ids already sent live in the checkpointed state store for the life of the query, so a copy is recognised however
    late it comes and whatever was restarted. Chat messages and comments without an id always pass. The table
    ``collected`` holds what was published.
    """
    named = I.statuses_as_posts(I.qualifying_statuses(statuses)).unionByName(
        I.comments_as_posts(I.qualifying_comments(pages)), allowMissingColumns=True)
    # The few comments without an id get a fresh one. Chat messages all have fresh ids and need no state.
    named = named.withColumn("post_id", F.when(F.col("post_id") != "", F.col("post_id")).otherwise(new_id()))
    once = named.dropDuplicates(["source", "post_id"]).unionByName(I.chat_to_posts(lines), allowMissingColumns=True)
    fields = [c for c in once.columns if c != "topic"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        value = F.to_json(F.struct(*fields), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
        key = F.when(F.col("source") != "twitch", F.col("post_id"))
        rows = batch.select("topic", key.alias("msg_key"), "source", "author", "text", "lang", value.alias("value"))
        write_batch(rows, sinks.table("collected"), batch_id)
        # Published from the table, so that both hold the same fresh ids.
        written = read_batch(rows.sparkSession, sinks.table("collected"), batch_id)
        if written is not None:
            TP.publish(written, sinks.bootstrap, sinks.store, batch_id)

    return start(once, "collect_posts", checkpoint, handle, trigger)


def publish_replay(corpus: DataFrame, sinks: Sinks, rounds: int = 1) -> None:
    """Publish the corpus as raw posts, ``rounds`` times over, each to the topic of its platform and
    keyed by its post id."""
    posts = corpus_replay(corpus, rounds).withColumn("timestamp", F.current_timestamp())
    records = posts.select("topic", F.col("post_id").alias("msg_key"),
                           TP.json_value([c for c in posts.columns if c != "topic"]).alias("value"))
    TP.publish(records, sinks.bootstrap, sinks.store)
