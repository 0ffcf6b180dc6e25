"""Sources, sinks and streaming jobs: round trips, quarantine, stream equals batch, restarts."""

from __future__ import annotations

from pyspark.sql import functions as F

from vigia.operators import monitor as M
from vigia.schemas import CLASSIFIED_FIELDS, RAW_POST, RAW_POST_FIELDS
from vigia.sources import files as FL
from vigia.sources import topics as TP
from vigia.sources.tables import read_table
from vigia.streaming import jobs as J

ONCE = {"availableNow": True}


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.select(*cols).collect()), key=repr)


def test_published_posts_decode_back(spark, odd):
    posts = read_table(spark, odd, "raw_posts")
    records = TP.post_records(posts)
    back = records.select(F.from_json("value", RAW_POST).alias("p")).select("p.*")
    assert _rows(back, RAW_POST_FIELDS[:11]) == _rows(posts, RAW_POST_FIELDS[:11])
    decoded = records.select("msg_key", F.from_json("value", RAW_POST).alias("p"))
    twitch = decoded.filter(F.col("p.source") == "twitch")
    assert twitch.count() > 0 and twitch.filter(F.col("msg_key").isNotNull()).count() == 0
    others = decoded.filter(~F.coalesce(F.col("p.source") == "twitch", F.lit(False)))
    assert others.filter(~F.col("msg_key").eqNullSafe(F.col("p.post_id"))).count() == 0


def test_every_record_is_parsed_or_quarantined(spark, odd):
    records = read_table(spark, odd, "wire_messages")
    parsed, bad = TP.parse_posts(records), TP.quarantine(records)
    assert parsed.count() + bad.count() == records.count()
    assert bad.filter(F.col("reason").isNull()).count() == 0
    # Damaged values made up for the test, each with the reason it must be quarantined for.
    made = spark.createDataFrame(
        [("t", 0, i, None, None, v) for i, v in enumerate(['{"post_id": 1, "text": null}', "{}", "null",
                                                             "[]", "", '{"a": "cut', "'x'"])],
        "topic string, kafka_partition int, kafka_offset bigint, broker_ts timestamp, msg_key string, value string")
    ok = TP.parse_posts(made).collect()
    assert [(r["post_id"], r["text"], r["source"]) for r in ok] == [("", "", "unknown"), ("", "", "unknown")]
    assert sorted(r["reason"] for r in TP.quarantine(made).collect()) == [
        "empty", "malformed", "malformed", "not_object", "not_object"]


def test_a_value_must_be_one_whole_object(spark):
    # Values made up for the test: text or a second object behind the first, a repeated key, white space.
    values = ['{"post_id": "a"} x', '{} {}', '{},{}', '{}] [', '{"post_id": "a", "post_id": "b"}', ' {"post_id": "c"}\n']
    made = spark.createDataFrame(
        [("t", 0, i, None, None, v) for i, v in enumerate(values)],
        "topic string, kafka_partition int, kafka_offset bigint, broker_ts timestamp, msg_key string, value string")
    assert sorted(r["post_id"] for r in TP.parse_posts(made).collect()) == ["b", "c"]
    assert [r["reason"] for r in TP.quarantine(made).collect()] == ["malformed"] * 4


def test_raw_posts_job_writes_the_quarantine(spark, odd, scratch_dir):
    from vigia.plans import streams

    posts = streams.parse_raw_posts(spark, odd, f"{scratch_dir}/quarantine")
    bad = spark.read.parquet(f"{scratch_dir}/quarantine")
    assert bad.count() > 0 and bad.filter("reason IS NULL").count() == 0
    assert posts.count() + bad.count() == read_table(spark, odd, "wire_messages").count()


def _store_from(spark, odd, folder, parts: int):
    """Land the odd broker records as ``parts`` files of an offline topic store."""
    records = read_table(spark, odd, "wire_messages").withColumn(
        "_part", F.abs(F.hash("kafka_offset", "topic")) % parts)
    for p in range(parts):
        records.filter(F.col("_part") == p).drop("_part").write.mode("append").parquet(folder)
    return records.drop("_part")


def test_hate_detector_stream_equals_batch_across_restarts(spark, odd, scratch_dir):
    store = f"{scratch_dir}/store"
    records = _store_from(spark, odd, store, parts=3)
    sinks = J.Sinks(out=f"{scratch_dir}/out", store=f"{scratch_dir}/topics")
    checkpoint = f"{scratch_dir}/checkpoint"
    for _ in range(2):
        # Two runs over the same checkpoint: the second resumes and must add nothing.
        stream = TP.read_topics(spark, TP.RAW_TOPICS, True, store=store, checkpoint=f"{scratch_dir}/src",
                                max_files_per_trigger=1)
        q = J.hate_detector(spark, stream, sinks, checkpoint, jsonl=f"{scratch_dir}/jsonl", trigger=ONCE)
        q.awaitTermination()
    got = spark.read.parquet(sinks.table("classified")).drop("batch")
    expected = J.classify_records(TP.parse_posts(records.filter(F.col("topic").isin(*TP.RAW_TOPICS))))
    cols = ["topic", "kafka_partition", "kafka_offset", "post_id", "toxicity_score", "latency_ms",
            "is_hate_speech", "processed_at"]
    assert _rows(got, cols) == _rows(expected, cols)
    files = FL.read_classified_files(spark, f"{scratch_dir}/jsonl", deduplicate=False)
    assert files.count() == expected.count()
    assert _rows(files, ["post_id", "toxicity_score", "processed_at"]) == _rows(
        expected, ["post_id", "toxicity_score", "processed_at"])
    totals = J.running_totals(spark, sinks).first()
    assert totals["processed"] == expected.count()
    topic = FL.read_classified_topic(spark, store=sinks.store, deduplicate=False)
    assert topic.count() == expected.count()


def test_latency_monitor_alerts_equal_batch(spark, odd, scratch_dir):
    store = f"{scratch_dir}/store"
    records = _store_from(spark, odd, store, parts=2)
    sinks = J.Sinks(out=f"{scratch_dir}/out")
    stream = TP.read_topics(spark, TP.RAW_TOPICS, True, store=store, checkpoint=f"{scratch_dir}/src",
                            max_files_per_trigger=1)
    J.latency_monitor(spark, stream, sinks, f"{scratch_dir}/cp", trigger=ONCE).awaitTermination()
    got = spark.read.parquet(sinks.table("sla_alerts"))
    lat = J.record_latency(records.filter(F.col("topic").isin(*TP.RAW_TOPICS)))
    expected = lat.filter(F.col("latency_us") > 2_000_000)
    assert got.count() == expected.count()
    snap = spark.read.parquet(sinks.table("latency_snapshot")).orderBy(F.col("batch").desc()).first()
    assert snap["processed"] == lat.count()


def test_read_corpus_skips_junk_and_empty_paths(spark, scratch_dir):
    # Corpus lines made up for the test, mixed with blank, cut-off and non-object lines.
    good = ['{"id": "a", "text": "hola", "extra": 1}', '{"id": "b"}']
    junk = ["", "[1]", '{"id": "c', "null"]
    spark.createDataFrame([(v,) for v in junk], "value string").write.text(f"{scratch_dir}/junk")
    spark.createDataFrame([(v,) for v in good + junk], "value string").write.text(f"{scratch_dir}/good")
    got = FL.read_corpus_jsonl(spark, [f"{scratch_dir}/missing", f"{scratch_dir}/junk", f"{scratch_dir}/good"])
    assert sorted((r["id"], r["text"]) for r in got.collect()) == [("a", "hola"), ("b", None)]


def test_classified_files_need_a_finished_file(spark, scratch_dir):
    import pytest

    spark.createDataFrame([("{}",)], "value string").write.text(f"{scratch_dir}/_in_progress")
    with pytest.raises(FileNotFoundError):
        FL.read_classified_files(spark, f"{scratch_dir}/nothing_here")


def test_dedup_first_delivery(spark, odd):
    raw = read_table(spark, odd, "raw_posts")
    got = M.dedup_first_delivery(raw, columns=["post_id", "kafka_offset", "broker_ts"])
    keyed = got.filter(F.col("post_id").isNotNull() & (F.col("post_id") != ""))
    assert keyed.count() == keyed.select("post_id").distinct().count()
    blanks = raw.filter(F.col("post_id").isNull() | (F.col("post_id") == "")).count()
    assert got.count() == keyed.count() + blanks


def test_first_deliveries_across_restarts(spark, odd, scratch_dir):
    """Batches in delivery order give the same posts as the whole table; a copy in a later run never passes."""
    raw = read_table(spark, odd, "raw_posts").select("post_id", "text", "kafka_partition", "kafka_offset", "broker_ts")
    middle = raw.agg(F.expr("percentile_approx(broker_ts, 0.5)")).first()[0]
    source, sinks = f"{scratch_dir}/source", J.Sinks(out=f"{scratch_dir}/out")
    for part in (raw.filter(F.col("broker_ts") <= F.lit(middle)), raw.filter(F.col("broker_ts") > F.lit(middle)), raw.filter("post_id != ''")):
        part.write.mode("append").parquet(source)
        posts = spark.readStream.schema(raw.schema).parquet(source)
        J.deduplicate(posts, sinks, f"{scratch_dir}/checkpoint", trigger=ONCE).awaitTermination()
    assert _rows(J.read_table(spark, sinks, "deduplicated"), raw.columns) == _rows(M.dedup_first_delivery(raw), raw.columns)


def test_stream_classification_columns(spark, odd):
    records = read_table(spark, odd, "wire_messages")
    out = J.classify_records(TP.parse_posts(records))
    assert out.columns == ["topic", "kafka_partition", "kafka_offset", *CLASSIFIED_FIELDS]


def test_trend_and_burst_streams_equal_batch(spark, odd, scratch_dir):
    store = f"{scratch_dir}/store"
    records = _store_from(spark, odd, store, parts=2)
    sinks = J.Sinks(out=f"{scratch_dir}/out", store=f"{scratch_dir}/topics")
    stream = TP.read_topics(spark, TP.RAW_TOPICS, True, store=store, checkpoint=f"{scratch_dir}/src")
    J.hate_detector(spark, stream, sinks, f"{scratch_dir}/cp", trigger=ONCE).awaitTermination()
    trend_sinks = J.Sinks(out=f"{scratch_dir}/trend_out")
    classified = J.classified_stream(spark, sinks, f"{scratch_dir}/trend_src")
    J.trend_counter(spark, classified, trend_sinks, f"{scratch_dir}/trend_cp", trigger=ONCE).awaitTermination()
    burst_sinks = J.Sinks(out=f"{scratch_dir}/burst_out")
    classified = J.classified_stream(spark, sinks, f"{scratch_dir}/burst_src")
    J.burst_detector(spark, classified, burst_sinks, f"{scratch_dir}/burst_cp", trigger=ONCE).awaitTermination()

    posts = TP.parse_posts(records.filter(F.col("topic").isin(*TP.RAW_TOPICS)))
    flagged = M.flagged(posts)
    cols = ["window_start", "total", "hate_count", "political_count"]
    assert _rows(J.trends(spark, trend_sinks), cols) == _rows(M.sliding_trends(flagged), cols)
    cols = ["window_end", "total_toxic", "hate_count", "terruco_count"]
    assert _rows(J.bursts(spark, burst_sinks), cols) == _rows(M.burst_alerts(flagged), cols)


def test_mastodon_ingest_stream_emits_each_status_once_across_restarts(spark, odd, scratch_dir):
    from vigia.operators import ingest as I

    statuses = read_table(spark, odd, "mastodon_statuses")
    folder = f"{scratch_dir}/statuses"
    part = F.abs(F.hash("fetched_at")) % 3
    for p in range(3):
        statuses.filter(part == p).write.mode("append").parquet(folder)
    sinks = J.Sinks(out=f"{scratch_dir}/out", store=f"{scratch_dir}/topics")
    for _ in range(2):
        stream = spark.readStream.schema(statuses.schema).option("maxFilesPerTrigger", 1).parquet(folder)
        posts = I.statuses_as_posts(I.qualifying_statuses(stream))
        J.ingest(spark, posts, sinks, f"{scratch_dir}/cp", "raw-tweets", trigger=ONCE).awaitTermination()
    emitted = J.read_table(spark, sinks, "ingested_raw-tweets")
    ids = [r["post_id"] for r in emitted.collect()]
    assert len(ids) == len(set(ids))
    assert set(ids) == {r["post_id"] for r in I.mastodon_to_posts(statuses).collect()}


def test_reddit_comments_are_published_once_across_restarts(spark, odd, scratch_dir):
    from vigia.operators import ingest as I

    pages = read_table(spark, odd, "reddit_pages")
    folder = f"{scratch_dir}/pages"
    pages.repartition(2).write.parquet(folder)
    sinks = J.Sinks(out=f"{scratch_dir}/out", store=f"{scratch_dir}/topics")
    for _ in range(2):
        stream = spark.readStream.schema(pages.schema).option("maxFilesPerTrigger", 1).parquet(folder)
        posts = I.comments_as_posts(I.qualifying_comments(stream))
        J.ingest(spark, posts, sinks, f"{scratch_dir}/cp", "raw-comments", trigger=ONCE).awaitTermination()
    sent = TP.read_topics_bounded(spark, ["raw-comments"], store=sinks.store)
    keys = [r["msg_key"] for r in sent.collect()]
    assert len(keys) == len(set(keys)) == I.reddit_to_posts(pages).count()
    assert sorted(keys) == sorted(r["post_id"] for r in TP.parse_posts(sent).collect())
    named = {r["id"] for r in I.qualifying_comments(pages).select("id").collect() if r["id"]}
    assert named <= set(keys)


def test_chat_lines_are_published_without_key_or_state(spark, scratch_dir):
    from vigia.operators import ingest as I

    # Chat-server lines made up for the test; both are the same message.
    lines = spark.createDataFrame([(":ana!ana@h.tv PRIVMSG #canal :hola a todos",)] * 2, "line string").selectExpr(
        "timestamp'2026-03-01 12:00:00' AS received_at", "line")
    lines.write.parquet(f"{scratch_dir}/lines")
    sinks = J.Sinks(out=f"{scratch_dir}/out", store=f"{scratch_dir}/topics")
    stream = spark.readStream.schema(lines.schema).parquet(f"{scratch_dir}/lines")
    query = J.ingest(spark, I.chat_to_posts(stream), sinks, f"{scratch_dir}/cp", "raw-comments", keyed=False, trigger=ONCE)
    query.awaitTermination()
    sent = TP.read_topics_bounded(spark, ["raw-comments"], store=sinks.store)
    assert [r["msg_key"] for r in sent.collect()] == [None, None]
    table = J.read_table(spark, sinks, "ingested_raw-comments")
    assert {r["post_id"] for r in table.collect()} == {r["post_id"] for r in TP.parse_posts(sent).collect()}
    assert not query.lastProgress["stateOperators"]


def test_replayed_corpus_is_published_by_platform(spark, scratch_dir):
    rows = [("a1", "hola", "twitter", "ana", "d", "", None), ("b2", "que tal", "reddit", "bo", "d", "", "peru")]
    made = spark.createDataFrame(rows, "id string, text string, source string, author string, origin string, label string, subreddit string")
    sinks = J.Sinks(out=f"{scratch_dir}/out", store=f"{scratch_dir}/topics")
    J.publish_replay(made, sinks, rounds=2)
    sent = TP.read_topics_bounded(spark, TP.RAW_TOPICS, store=sinks.store)
    posts = TP.parse_posts(sent, ("topic", "msg_key")).collect()
    assert sorted((r["topic"], r["text"]) for r in posts) == [("raw-comments", "que tal")] * 2 + [("raw-tweets", "hola")] * 2
    assert all(r["msg_key"] == r["post_id"] for r in posts) and len({r["post_id"] for r in posts}) == 4


def test_late_records_count_in_trends_peaks_and_bursts(spark, odd, scratch_dir):
    from vigia.sources.files import decode_classified

    records = read_table(spark, odd, "wire_messages").filter(F.col("topic").isin(*TP.RAW_TOPICS))
    posts = J.classify_records(TP.parse_posts(records)).select(*CLASSIFIED_FIELDS).cache()
    low, high = posts.agg(F.min("processed_at"), F.max("processed_at")).first()
    quarter = F.floor((F.unix_micros("processed_at") - int(low.timestamp() * 1e6)) * 4 / ((high - low).total_seconds() * 1e6 + 1))
    store = f"{scratch_dir}/newest_first"
    for part in (3, 2, 1, 0):
        # Half of each quarter comes with the next batch, so that windows fill up from several batches.
        posts.filter(F.greatest(F.lit(0), quarter - (F.hash("post_id") % 2 == 0).cast("int")) == part).select(
            F.lit(TP.CLASSIFIED_TOPIC).alias("topic"), F.lit(0).alias("kafka_partition"), F.lit(0).cast("long").alias("kafka_offset"),
            F.col("processed_at").alias("broker_ts"), F.lit(None).cast("string").alias("msg_key"),
            TP.json_value(CLASSIFIED_FIELDS).alias("value")).coalesce(1).write.mode("append").parquet(store)
    landed = decode_classified(spark.read.parquet(store)).cache()
    assert landed.select("processed_at").exceptAll(posts.select("processed_at")).count() == 0
    assert landed.count() == posts.count()
    sinks = J.Sinks(out=f"{scratch_dir}/out", store=f"{scratch_dir}/published")
    for name, job in (("trends", J.trend_counter), ("bursts", J.burst_detector)):
        source = TP.read_topics(spark, [TP.CLASSIFIED_TOPIC], True, store=store, checkpoint=f"{scratch_dir}/{name}",
                                max_files_per_trigger=1)
        job(spark, decode_classified(source), sinks, f"{scratch_dir}/{name}_cp", trigger=ONCE).awaitTermination()
    flagged = J._flags(landed)
    assert J.read_table(spark, sinks, "trend_counts").select("batch").distinct().count() >= 4
    cols = ["window_start", "total", "hate_count"]
    assert _rows(J.trends(spark, sinks), cols) == _rows(M.sliding_trends(flagged), cols)
    cols = ["detected_at", "current_count", "average"]
    assert _rows(J.peaks(spark, sinks), cols) == _rows(M.detect_peaks(M.sliding_trends(flagged)), cols)
    cols = ["window_end", "total_toxic"]
    expected = _rows(M.burst_alerts(flagged), cols)
    assert _rows(J.bursts(spark, sinks), cols) == expected
    published = TP.read_topics_bounded(spark, [TP.ALERTS_TOPIC], store=f"{scratch_dir}/published").select(
        F.get_json_object("value", "$.window_end").cast("long").alias("window_end")).collect()
    assert sorted(r[0] for r in published) == sorted(r[0] for r in expected)


def test_one_batch_is_read_without_the_others(spark, scratch_dir):
    path = f"{scratch_dir}/state"
    for batch_id in range(6):
        J.write_batch(spark.range(batch_id).coalesce(1), path, batch_id)
    assert J.read_batch(spark, path, 0) is None and J.read_batch(spark, path, 9) is None
    newest = J.read_batch(spark, path, 5)
    assert newest.columns == ["id"] and newest.count() == 5 and len(newest.inputFiles()) == 1


def test_classified_history_comes_from_the_topic_or_the_files(spark, scratch_dir):
    import pytest

    # Records made up for the test: post "a" was delivered twice.
    made = spark.createDataFrame([(2, "a"), (1, "a"), (3, "b")], "s int, id string").selectExpr(
        "'raw-tweets' AS topic", "0 AS kafka_partition", "CAST(s AS bigint) AS kafka_offset",
        "timestamp_seconds(s) AS broker_ts", "id AS msg_key", "to_json(struct(id AS post_id, 'hola' AS text)) AS value")
    classified = J.classify_records(TP.parse_posts(made)).select(*CLASSIFIED_FIELDS)
    FL.write_jsonl(classified, f"{scratch_dir}/files")
    only_b = classified.filter("post_id = 'b'").select(
        F.lit(TP.CLASSIFIED_TOPIC).alias("topic"), F.lit(0).alias("kafka_partition"), F.lit(0).cast("long").alias("kafka_offset"),
        "processed_at", F.lit(None).cast("string").alias("msg_key"), TP.json_value(CLASSIFIED_FIELDS).alias("value")
    ).withColumnRenamed("processed_at", "broker_ts")
    only_b.write.parquet(f"{scratch_dir}/topic")
    only_b.limit(0).write.parquet(f"{scratch_dir}/silent")

    def loaded(mode, **places):
        rows = FL.load_classified(spark, mode, **places).collect()
        return sorted((r["data_source"], r["post_id"], r["processed_at"].timestamp()) for r in rows)

    files, in_files = f"{scratch_dir}/files", [("files", "a", 1), ("files", "b", 3)]
    assert loaded("files", files=files) == loaded("auto", files=files) == in_files
    assert loaded("auto", files=files, store=f"{scratch_dir}/topic") == [("topic", "b", 3)]
    assert loaded("auto", files=files, store=f"{scratch_dir}/silent") == in_files
    assert loaded("topic", files=files) == loaded("files", files=f"{scratch_dir}/missing") == []
    with pytest.raises(ValueError):
        loaded("else")
