"""Did every post that reached the raw topics get classified? Lost ones are found and can be replayed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.sources.files import decode_classified
from vigia.sources.topics import parse_posts


def audited_posts(messages: DataFrame, records: DataFrame) -> DataFrame:
    """One row per raw topic and post id: ``first_seen``, ``messages``, ``records`` (0 for a lost post) and the first
    message as ``msg_key`` and ``value``.

    Copies of a message or record, equal in their place in the topic, count once. Messages that are no posts or
    have no id are left out.
    """
    place = ["kafka_partition", "kafka_offset"]
    read = parse_posts(messages, ["topic", *place, "broker_ts", "msg_key", "value"]).filter(F.col("post_id") != "")
    # Counted by place first: one id may have very many messages.
    once = read.groupBy("topic", "post_id", *place).agg(F.min_by(F.struct("broker_ts", "msg_key", "value"), "broker_ts").alias("m"))
    order = F.struct("m.broker_ts", *place)
    posts = once.groupBy("topic", "post_id").agg(F.count(F.lit(1)).alias("messages"), F.min_by("m", order).alias("m"))
    answers = decode_classified(records, keep=place).filter(F.col("post_id").isNotNull())
    answers = answers.select("post_id", *place).distinct().groupBy("post_id").agg(F.count(F.lit(1)).alias("records"))
    return posts.join(answers, "post_id", "left").select(
        "topic", "post_id", F.col("m.broker_ts").alias("first_seen"), "messages", F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        "m.msg_key", "m.value")


def delivery_audit(posts: DataFrame) -> DataFrame:
    """Received, classified, missing and repeated posts per raw topic and hour of their first message.

    A post is repeated if it has more records than messages.
    """
    answered = F.col("records") > 0
    return posts.groupBy("topic", F.date_trunc("hour", "first_seen").alias("hour")).agg(
        F.count(F.lit(1)).alias("received"), F.count_if(answered).alias("classified"), F.count_if(~answered).alias("missing"),
        F.count_if(F.col("records") > F.col("messages")).alias("repeated"))


def messages_to_replay(posts: DataFrame) -> DataFrame:
    """The first message of each lost post, ready to be published again."""
    return posts.filter("records = 0").select("topic", "msg_key", "value")
