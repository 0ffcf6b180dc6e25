"""Platform payloads to raw posts: Mastodon statuses, Reddit comment pages, chat lines, labelled
tweets, plus the HTML-to-text step.

Each function takes the landed payload table (or stream) and returns raw posts. "Emit each id once"
is a ``min_by`` per id on the arrival order, which combines map-side and stays exact under skew.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from vigia.functions.text import SPACE, WORD
from vigia.operators.corpus import reddit_comments
from vigia.session import ship_python_code

TAG = r"<[^>]+>"


@pandas_udf(StringType())
def _unescape(values: pd.Series) -> pd.Series:
    return values.map(lambda v: html.unescape(v) if isinstance(v, str) else v)


def strip_space(text: Column) -> Column:
    """Trim Unicode white space at both ends."""
    return F.regexp_replace(text, rf"^[{SPACE}]+|[{SPACE}]+$", "")


def html_to_text(df: DataFrame, col: str = "content", out: str = "text") -> DataFrame:
    """Tags become spaces, character references are decoded once (all HTML5 names and numeric
    forms), white-space runs become one space and the ends are trimmed. Null gives ''.

    The Arrow-batched decoder gets the texts that contain '&', and null for all others, which stay in the JVM.
    """
    ship_python_code()
    untagged = df.withColumn("_untagged", F.regexp_replace(F.coalesce(F.col(col), F.lit("")), TAG, " "))
    coded = untagged.withColumn("_decoded", _unescape(F.when(F.col("_untagged").contains("&"), F.col("_untagged"))))
    plain = F.coalesce("_decoded", "_untagged")
    return coded.withColumn(out, F.trim(F.regexp_replace(plain, rf"[{SPACE}]+", " "))).drop("_untagged", "_decoded")


def qualifying_statuses(statuses: DataFrame, min_len: int = 10) -> DataFrame:
    """Statuses with an id, a Spanish or undetermined language and at least ``min_len`` characters
    of plain text (column ``text``)."""
    texts = html_to_text(statuses, "content", "text")
    lang_ok = F.col("language").isNull() | F.col("language").isin("es", "und", "")
    return texts.filter(F.col("status_id").isNotNull() & (F.col("status_id") != "") & lang_ok
                        & (F.length("text") >= min_len))


def statuses_as_posts(ok: DataFrame) -> DataFrame:
    """Qualifying statuses shaped as raw posts for the raw-tweets topic."""
    return ok.select(
        F.concat(F.lit("mstdn_"), F.col("status_id")).alias("post_id"), "text",
        F.lit("mastodon").alias("source"),
        F.coalesce(F.col("account.username"), F.lit("unknown")).alias("author"),
        F.col("fetched_at").alias("timestamp"),
        F.when(F.col("language").isNull() | (F.col("language") == ""), F.lit("es")).otherwise(
            F.col("language")).alias("lang"),
        "url", F.col("favourites_count").alias("favourites"),
        F.col("reblogs_count").alias("reblogs"), "created_at",
        F.lit("raw-tweets").alias("topic"))


def mastodon_to_posts(statuses: DataFrame, min_len: int = 10) -> DataFrame:
    """Raw posts from polled statuses: one per status id, from its first qualifying poll."""
    ok = qualifying_statuses(statuses, min_len)
    cols = ["text", "account", "fetched_at", "language", "url", "favourites_count",
            "reblogs_count", "created_at"]
    first = ok.groupBy("status_id").agg(
        F.min_by(F.struct(*cols), F.col("fetched_at")).alias("r")).select("status_id", "r.*")
    return statuses_as_posts(first)


def new_id() -> Column:
    """A fresh 32-hex id."""
    return F.regexp_replace(F.expr("uuid()"), "-", "")


def qualifying_comments(pages: DataFrame, min_len: int = 10) -> DataFrame:
    """Comments of fetched pages that are not deleted and have at least ``min_len`` characters."""
    comments = reddit_comments(pages)
    trimmed = strip_space(F.coalesce(F.col("body"), F.lit("")))
    return comments.filter((F.length(trimmed) >= min_len) & (trimmed != "[deleted]"))


def comments_as_posts(ok: DataFrame) -> DataFrame:
    """Qualifying comments shaped as raw posts for the raw-comments topic."""
    return ok.select(
        F.col("id").alias("post_id"), F.col("body").alias("text"), F.lit("reddit").alias("source"),
        F.coalesce(F.col("author"), F.lit("unknown")).alias("author"),
        F.coalesce(F.col("subreddit"), F.lit("")).alias("subreddit"),
        F.coalesce(F.col("created_utc"), F.lit(0)).cast("long").alias("original_created_utc"),
        F.coalesce(F.col("score"), F.lit(0)).cast("long").alias("score"),
        F.coalesce(F.col("permalink"), F.lit("")).alias("permalink"),
        F.coalesce(F.col("parent_id"), F.lit("")).alias("parent_id"),
        F.col("fetched_at").alias("timestamp"), F.lit("es").alias("lang"),
        F.lit("raw-comments").alias("topic"))


def reddit_to_posts(pages: DataFrame, min_len: int = 10) -> DataFrame:
    """Raw posts from fetched comment pages; a comment id already emitted is skipped (ids that are
    null or '' are never suppressed and get a fresh id)."""
    ok = qualifying_comments(pages, min_len)
    has_id = F.col("id").isNotNull() & (F.col("id") != "")
    cols = ["body", "author", "subreddit", "created_utc", "score", "permalink", "parent_id",
            "fetched_at"]
    order = F.struct("fetched_at", "fetch_id", "pos")
    firsts = ok.filter(has_id).groupBy("id").agg(F.min_by(F.struct(*cols), order).alias("r")).select(
        "id", "r.*")
    anonymous = ok.filter(~F.coalesce(has_id, F.lit(False))).select(new_id().alias("id"), *cols)
    return comments_as_posts(firsts.unionByName(anonymous))


# Chat-server message lines: ':user!ident@host PRIVMSG #channel :message', matched at the start.
CHAT_LINE = rf"^:([{WORD}]+)![{WORD}]+@[{WORD}.]+ PRIVMSG #([{WORD}]+) :([^\n]*)"


def chat_to_posts(lines: DataFrame, min_len: int = 2) -> DataFrame:
    """Raw posts from chat lines: one per channel message of at least ``min_len`` characters."""
    line = F.regexp_replace(F.col("line"), "\r$", "")
    parsed = lines.select("received_at", line.alias("_l")).filter(F.col("_l").rlike(CHAT_LINE))
    fields = parsed.select(
        "received_at",
        F.regexp_extract("_l", CHAT_LINE, 1).alias("author"),
        F.regexp_extract("_l", CHAT_LINE, 2).alias("channel"),
        strip_space(F.regexp_extract("_l", CHAT_LINE, 3)).alias("text"))
    kept = fields.filter(F.length("text") >= min_len)
    return kept.select(
        F.concat(F.lit("twitch_"), new_id()).alias("post_id"), "text", F.lit("twitch").alias("source"),
        "author", "channel", F.col("received_at").alias("timestamp"), F.lit("es").alias("lang"),
        F.lit("raw-comments").alias("topic"))


def labelled_tweets_to_corpus(df: DataFrame) -> DataFrame:
    """Annotated tweets as corpus rows: exact '1' flags for hate speech and aggressiveness."""
    return df.select(
        F.col("tweet_id").alias("id"), F.coalesce(F.col("text"), F.lit("")).alias("text"),
        F.coalesce(F.col("hs") == "1", F.lit(False)).alias("is_hate_speech"),
        F.coalesce(F.col("ag") == "1", F.lit(False)).alias("is_aggressive"),
        F.concat(F.lit("user_"), F.col("tweet_id")).alias("author"), F.lit("twitter").alias("source"))


def lexicon_agreement(labelled: DataFrame, predicted_col: str = "predicted",
                      gold_col: str = "gold") -> DataFrame:
    """Confusion counts and precision / recall / F1 of a predicted flag against a gold flag."""
    p, g = F.col(predicted_col), F.col(gold_col)
    agg = labelled.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(p & g).alias("tp"), F.count_if(p & ~g).alias("fp"),
        F.count_if(~p & g).alias("fn"), F.count_if(~p & ~g).alias("tn"))
    tp, fp, fn = F.col("tp").cast("double"), F.col("fp").cast("double"), F.col("fn").cast("double")
    precision = F.when(F.col("tp") + F.col("fp") > 0, tp / (tp + fp))
    recall = F.when(F.col("tp") + F.col("fn") > 0, tp / (tp + fn))
    staged = agg.select("*", precision.alias("precision"), recall.alias("recall"))
    pr, rc = F.col("precision"), F.col("recall")
    f1 = F.when(pr.isNotNull() & rc.isNotNull() & (pr + rc > 0), pr * rc * 2 / (pr + rc))
    return staged.select("rows", "tp", "fp", "fn", "tn", "precision", "recall", f1.alias("f1"))
