"""Explicit schemas of the records that cross job boundaries (nothing is inferred on read)."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, B = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType()

METADATA = T.StructType([
    T.StructField("likes", L), T.StructField("retweets", L), T.StructField("subreddit", S),
    T.StructField("gold_label", S), T.StructField("hashtag", S), T.StructField("url", S),
    T.StructField("favourites", L), T.StructField("reblogs", L), T.StructField("created_at", S),
    T.StructField("permalink", S), T.StructField("parent_id", S), T.StructField("channel", S),
])

# A raw post as producers publish it (the union of the platform fields, all nullable).
RAW_POST = T.StructType([
    T.StructField("post_id", S), T.StructField("original_id", S), T.StructField("text", S),
    T.StructField("source", S), T.StructField("origin", S), T.StructField("author", S),
    T.StructField("timestamp", S), T.StructField("lang", S), T.StructField("subreddit", S),
    T.StructField("original_created_utc", L), T.StructField("score", L),
    T.StructField("metadata", METADATA),
])
RAW_POST_FIELDS = tuple(f.name for f in RAW_POST.fields)

# A broker record: what a topic holds, whether read from a broker or from the offline topic store.
BROKER_RECORD = T.StructType([
    T.StructField("topic", S), T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", L), T.StructField("broker_ts", T.TimestampType()),
    T.StructField("msg_key", S), T.StructField("value", S),
])

SENTIMENT = T.StructType([T.StructField("score", D), T.StructField("label", S)])
POLITICAL = T.StructType([
    T.StructField("label", S), T.StructField("scores", T.MapType(S, L)),
    T.StructField("polarization_index", D),
])

# A classified post as published on the classified topic and in the JSON-lines history.
CLASSIFIED = T.StructType([
    T.StructField("post_id", S), T.StructField("source", S), T.StructField("origin", S),
    T.StructField("author", S), T.StructField("text", S), T.StructField("text_preview", S),
    T.StructField("is_hate_speech", B), T.StructField("hate_words", T.ArrayType(S)),
    T.StructField("is_terruco", B), T.StructField("terruco_matches", T.ArrayType(S)),
    T.StructField("sentiment", SENTIMENT), T.StructField("political_classification", POLITICAL),
    T.StructField("discrimination_types", T.ArrayType(S)), T.StructField("toxicity_score", D),
    T.StructField("needs_review", B), T.StructField("timestamp", S),
    T.StructField("processed_at", T.TimestampType()), T.StructField("latency_ms", D),
])
CLASSIFIED_FIELDS = tuple(f.name for f in CLASSIFIED.fields)

# A corpus record (JSON lines written by the corpus builder).
CORPUS = T.StructType([
    T.StructField("id", S), T.StructField("text", S), T.StructField("source", S),
    T.StructField("author", S), T.StructField("origin", S), T.StructField("label", S),
    T.StructField("subreddit", S),
])
