"""Topics: reading broker records, decoding raw posts, and publishing records.

A topic is read from a Kafka cluster when ``bootstrap`` servers are given, otherwise from an offline
topic store: a Parquet dataset of broker records (topic, partition, offset, broker time, key, value)
partitioned by topic. Both give the same columns, so every job runs unchanged on either.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigia.schemas import BROKER_RECORD, METADATA, RAW_POST_FIELDS
from vigia.session import reliable_checkpoint
from vigia.sources.fs import exists, stream_path

RAW_TOPICS = ("raw-tweets", "raw-comments")
CLASSIFIED_TOPIC = "classified-hate"
ALERTS_TOPIC = "alerts"
METRICS_TOPIC = "metrics"
BROKER_COLUMNS = tuple(f.name for f in BROKER_RECORD.fields)
# The offline store adds the micro-batch that wrote a record (null for records landed otherwise).
STORE_RECORD = T.StructType(BROKER_RECORD.fields + [T.StructField("batch", T.LongType())])


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        "topic", F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("broker_ts"), F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"))


def _start_marker(spark: SparkSession, checkpoint: str) -> dt.datetime:
    """The first start time of a query, kept in its checkpoint folder so restarts resume, not reset."""
    marker = checkpoint.rstrip("/") + "/_source_start"
    if not exists(spark, marker):
        now = dt.datetime.now(dt.timezone.utc)
        spark.createDataFrame([(now,)], "started timestamp").coalesce(1).write.mode(
            "errorifexists").parquet(marker)
    return spark.read.parquet(marker).first()["started"]


def read_topics(spark: SparkSession, topics: Sequence[str] = RAW_TOPICS, from_earliest: bool = False,
                bootstrap: str | None = None, store: str | None = None,
                checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to ``topics`` as one stream of broker records.

    From earliest, every record is read; otherwise only records arriving after the query first
    started (a restart resumes from its checkpointed offsets, so each record is read once).
    """
    if bootstrap:
        reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap)
                  .option("subscribe", ",".join(topics))
                  .option("startingOffsets", "earliest" if from_earliest else "latest"))
        return _from_kafka(reader.load())
    if store is None:
        raise ValueError("give Kafka bootstrap servers or an offline topic store")
    reader = spark.readStream.schema(STORE_RECORD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    records = reader.parquet(stream_path(spark, store)).filter(F.col("topic").isin(*topics))
    if not from_earliest:
        if checkpoint is None:
            raise ValueError("reading from latest offsets needs the query's checkpoint folder")
        started = _start_marker(spark, checkpoint)
        records = records.filter(F.col("broker_ts") > F.lit(started))
    return records.select(*BROKER_COLUMNS)


def read_topics_bounded(spark: SparkSession, topics: Sequence[str], bootstrap: str | None = None,
                        store: str | None = None) -> DataFrame:
    """Everything between the earliest and the latest offsets at read time, as a table."""
    if bootstrap:
        df = (spark.read.format("kafka").option("kafka.bootstrap.servers", bootstrap)
              .option("subscribe", ",".join(topics)).option("startingOffsets", "earliest")
              .option("endingOffsets", "latest").load())
        return _from_kafka(df)
    if store is None:
        raise ValueError("give Kafka bootstrap servers or an offline topic store")
    if not exists(spark, store):
        return spark.createDataFrame([], BROKER_RECORD)
    return spark.read.schema(STORE_RECORD).parquet(store).filter(
        F.col("topic").isin(*topics)).select(*BROKER_COLUMNS)


# ---------------------------------------------------------------------------------------------
# Decoding raw posts
# ---------------------------------------------------------------------------------------------

def _text_field(v: Column, name: str, default: str | None) -> Column:
    kind = F.schema_of_variant(F.variant_get(v, f"$.{name}", "variant"))
    value = F.variant_get(v, f"$.{name}", "string")
    out = F.when(kind == "STRING", value)
    return out.otherwise(F.lit(default)) if default is not None else out


def parse_whole_json(text: Column) -> Column:
    """``text`` as a variant; null unless all of it is one JSON value.

    The parser stops after the first value, so the text is parsed as the first of two array elements:
    anything behind the value then breaks the array or moves its end.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end"]')))
    return F.when(F.try_variant_get(pair, "$[1]", "string") == "end", F.try_variant_get(pair, "$[0]", "variant"))


def with_parsed_value(records: DataFrame) -> DataFrame:
    """Add ``_v`` (the value as a variant, null when not JSON) and ``_reason`` (null when the value
    is a JSON object, else why it is quarantined)."""
    v = parse_whole_json(F.col("value"))
    kind = F.schema_of_variant(v)
    reason = (F.when(F.col("value").isNull() | (F.col("value") == ""), F.lit("empty"))
              .when(v.isNull(), F.lit("malformed"))
              .when(~kind.startswith("OBJECT"), F.lit("not_object")))
    return records.withColumn("_v", v).withColumn("_reason", reason)


def parse_posts(records: DataFrame, keep: Sequence[str] = ("topic", "kafka_partition", "kafka_offset",
                                                           "broker_ts")) -> DataFrame:
    """Typed raw posts from records whose value is a JSON object (``{}`` included).

    ``post_id, text, author, origin, timestamp`` default to '' and ``source`` to 'unknown' when the
    key is absent, null or not a string; unknown keys are ignored.
    """
    parsed = with_parsed_value(records).filter(F.col("_reason").isNull())
    v = F.col("_v")
    return parsed.select(
        *keep,
        _text_field(v, "post_id", "").alias("post_id"),
        _text_field(v, "text", "").alias("text"),
        _text_field(v, "source", "unknown").alias("source"),
        _text_field(v, "origin", "").alias("origin"),
        _text_field(v, "author", "").alias("author"),
        _text_field(v, "timestamp", "").alias("timestamp"),
        F.try_variant_get(v, "$.lang", "string").alias("lang"),
        F.try_variant_get(v, "$.subreddit", "string").alias("subreddit"),
        F.try_variant_get(v, "$.score", "bigint").alias("score"),
        F.try_variant_get(v, "$.original_created_utc", "bigint").alias("original_created_utc"),
        F.try_variant_get(v, "$.metadata", METADATA.simpleString()).alias("metadata"),
    )


def quarantine(records: DataFrame) -> DataFrame:
    """Records whose value is not a JSON object, with the reason."""
    checked = with_parsed_value(records).filter(F.col("_reason").isNotNull())
    return checked.select("topic", "kafka_partition", "kafka_offset", "value",
                          F.col("_reason").alias("reason"))


# ---------------------------------------------------------------------------------------------
# Publishing
# ---------------------------------------------------------------------------------------------

def json_value(columns: Sequence[str]) -> Column:
    """One JSON object of the given columns: null fields as JSON null, times to the microsecond."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {
        "ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})


def post_records(posts: DataFrame) -> DataFrame:
    """Raw posts as topic records: the routed topic, the post id as key (none for chat posts or
    posts without id) and the post fields as one JSON value."""
    from vigia.operators.monitor import route_column

    cols = [c for c in RAW_POST_FIELDS if c in posts.columns]
    key = F.when((F.col("source") == "twitch") | F.col("post_id").isNull(), F.lit(None).cast("string")) \
        .otherwise(F.col("post_id"))
    return posts.select(route_column(F.col("source")).alias("topic"), key.alias("msg_key"),
                        json_value(cols).alias("value"))


def publish(records: DataFrame, bootstrap: str | None = None, store: str | None = None,
            batch_id: int | None = None) -> None:
    """Write (topic, msg_key, value) records to Kafka (at least once) or to the offline store.

    In the store, a micro-batch writes its own folder per topic, replaced if the batch is replayed,
    so a restarted stream never duplicates records there.
    """
    if bootstrap:
        (records.select("topic", F.col("msg_key").alias("key"), "value").write.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap).save())
        return
    if store is None:
        raise ValueError("give Kafka bootstrap servers or an offline topic store")
    staged = records.select(
        "topic", F.lit(0).cast("int").alias("kafka_partition"),
        F.monotonically_increasing_id().alias("kafka_offset"),
        F.current_timestamp().alias("broker_ts"), "msg_key", "value")
    if batch_id is None:
        staged.write.mode("append").partitionBy("topic").parquet(store)
        return
    staged = staged.withColumn("batch", F.lit(int(batch_id)))
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("topic", "batch").parquet(store))


def publish_rows(rows: DataFrame, store: str, topic: str | None = None, key: str | None = None, once: bool = False) -> DataFrame:
    """Publish each row as one JSON object to ``topic``, or to the topic in its own column ``topic``, and return the rows published.

    With ``once``, rows whose ``key`` the topic store holds already are left out, so a job that runs again sends
    nothing twice.
    """
    if once:
        held = read_topics_bounded(rows.sparkSession, [topic], store=store).select(F.col("msg_key").alias(key)).filter(F.col(key).isNotNull())
        rows = rows.join(held.distinct(), key, "left_anti").select(rows.columns)
    # Fixed first: ids drawn at random must be the same here and in the topic.
    rows = reliable_checkpoint(rows)
    name = F.lit(topic) if topic else F.col("topic")
    value = json_value([c for c in rows.columns if c != "topic"])
    publish(rows.select(name.alias("topic"), (F.col(key) if key else F.lit(None)).cast("string").alias("msg_key"), value.alias("value")), store=store)
    return rows
