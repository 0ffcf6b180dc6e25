"""The stored history: classified records of the topic and of the JSON-lines archive, one per post.

The topic forgets its records after a while and the archive repeats them. The history keeps each post once, with
the record of its first classification, in a table partitioned by date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigia.lexicon import DEFAULT, Lexicon
from vigia.operators import classify as C
from vigia.operators.sequence import with_position
from vigia.schemas import CLASSIFIED
from vigia.session import work_path
from vigia.sources.dated import date_key, read_dated, read_dates, replace_dates
from vigia.sources.files import ISO_TIMESTAMP, earliest_record
from vigia.sources.topics import with_parsed_value

_RECORD = [f for f in CLASSIFIED if f.name != "post_id"]
HISTORY = T.StructType([
    CLASSIFIED["post_id"], T.StructField("date", T.DateType()), T.StructField("in_topic", T.BooleanType()),
    T.StructField("in_files", T.BooleanType()), *_RECORD])
#: Unreadable values, with the place they came from: a topic partition and offset, or a file and line.
REJECTED = "found_in string, place string, position long, value string, reason string"
#: The fields that :func:`classify.classify_posts` finds anew.
_VERDICTS = ("is_hate_speech", "is_terruco", "needs_review")


def topic_values(records: DataFrame) -> DataFrame:
    """Broker records as values with their place."""
    return records.select(F.lit("topic").alias("found_in"), F.col("kafka_partition").cast("string").alias("place"),
                          F.col("kafka_offset").alias("position"), "value")


def file_values(lines: DataFrame) -> DataFrame:
    """Archive lines as values with their place. A file is still being written while a part of its path starts
    with '.' or '_'; its lines are left for later."""
    finished = ~F.col("file").rlike(r"(?:^|/)[._]")
    return lines.filter(finished).select(F.lit("files").alias("found_in"), F.col("file").alias("place"), F.col("line_number").alias("position"),
                                         F.col("line").alias("value"))


def rejected_values(values: DataFrame) -> DataFrame:
    """Values that are not JSON objects, with the reason."""
    return with_parsed_value(values).filter(F.col("_reason").isNotNull()).select(
        "found_in", "place", "position", "value", F.col("_reason").alias("reason")).distinct()


def consolidate(values: DataFrame) -> DataFrame:
    """One row per post (columns of :data:`HISTORY`): its record with the earliest ``processed_at``.

    ``in_topic`` and ``in_files`` tell where the post was found. Records without ``post_id`` and unreadable values are
    left out. Neither the order of the values nor repeats matter.
    """
    readable = with_parsed_value(values).filter(F.col("_reason").isNull())
    typed = readable.select("found_in", F.from_json("value", CLASSIFIED, {"timestampFormat": ISO_TIMESTAMP}).alias("r")).select("found_in", "r.*")
    return earliest_record(typed.filter(F.col("post_id").isNotNull()), [f.name for f in _RECORD], {
        "in_topic": F.max(F.col("found_in") == "topic"), "in_files": F.max(F.col("found_in") == "files"),
    }).withColumn("date", F.to_date("processed_at")).select(HISTORY.names)


def _before(new: Column, old: Column) -> Column:
    """Whether a time comes before another one; a missing time comes last."""
    return (new < old) | (new.isNotNull() & old.isNull())


def merge_history(spark: SparkSession, store: str, values: DataFrame) -> None:
    """Merge values into the history at ``store``; values merged before change nothing.

    Only the dates of new or changed posts are written anew. To find these posts, the stored ones are read
    by id, time and origin alone.
    """
    path = work_path(spark, "history-merge", unique=True)
    consolidate(values).write.parquet(path)
    new = spark.read.schema(HISTORY).parquet(path)
    known = read_dated(spark, store, HISTORY).select("post_id", *[F.col(c).alias(f"_{c}") for c in ("date", "processed_at", "in_topic", "in_files")])
    both = new.select("post_id", "date", "processed_at", "in_topic", "in_files").join(known, "post_id", "left")
    earlier = F.col("_in_topic").isNull() | _before(F.col("processed_at"), F.col("_processed_at"))
    more = (F.col("in_topic") & ~F.col("_in_topic")) | (F.col("in_files") & ~F.col("_in_files"))
    changed = both.filter(earlier | more).select(
        "post_id", earlier.alias("replaced"), F.when(earlier, F.col("date")).otherwise(F.col("_date")).alias("date"), "_date",
        (F.col("in_topic") | F.coalesce("_in_topic", F.lit(False))).alias("in_topic"),
        (F.col("in_files") | F.coalesce("_in_files", F.lit(False))).alias("in_files"), F.col("_in_topic").isNotNull().alias("stored"))
    changed.write.parquet(f"{path}-changes")
    changed = spark.read.schema(changed.schema).parquet(f"{path}-changes")
    # One row for each date at most.
    dates = {date_key(r[0]) for r in changed.select("date").union(changed.filter("stored").select("_date")).distinct().collect()}
    if not dates:
        return
    touched = read_dates(spark, store, HISTORY, dates)
    flags = ["post_id", "in_topic", "in_files"]
    record = [c for c in HISTORY.names if c not in flags]
    untouched = touched.join(changed.select("post_id"), "post_id", "left_anti")
    fresh = new.select("post_id", *record).join(changed.filter("replaced").select(flags), "post_id")
    flagged = touched.select("post_id", *record).join(changed.filter("not replaced").select(flags), "post_id")
    replace_dates(spark, store, untouched.unionByName(fresh).unionByName(flagged), dates)


def merge_rejected(spark: SparkSession, store: str, values: DataFrame) -> None:
    """Add unreadable values to the quarantine table at ``store``, each place once."""
    found = rejected_values(values)
    rows = found.withColumn("date", F.lit(None).cast("date"))
    schema = T.StructType([*T._parse_datatype_string(REJECTED), T.StructField("date", T.DateType())])
    held = read_dated(spark, store, schema)
    added = rows.join(held.select("found_in", "place", "position"), ["found_in", "place", "position"], "left_anti")
    if not added.isEmpty():
        replace_dates(spark, store, held.unionByName(added), {date_key(None)})


def relabelled(history: DataFrame, lexicon: Lexicon = DEFAULT) -> DataFrame:
    """The history with every analysis field found anew in the text (null counts as ''), and the stored record as ``old``."""
    kept = history.select("post_id", "text", F.struct("*").alias("old"))
    scored = C.with_scores(kept, lexicon)
    renewed = scored.select("old", *C.analysis_columns())
    return renewed.select(*[F.col(c) if c in C.ANALYSIS_COLUMNS else F.col("old")[c].alias(c) for c in HISTORY.names], "old")


def changed_verdicts(renewed: DataFrame) -> DataFrame:
    """Posts of :func:`relabelled` whose hate, terror-branding or review verdict is another one than before."""
    differs = [~F.col(c).eqNullSafe(F.col("old")[c]) for c in _VERDICTS]
    names = dict(zip((*_VERDICTS, "toxicity_score"), ("hate", "terruco", "review", "toxicity"), strict=True))
    return renewed.filter(differs[0] | differs[1] | differs[2]).select("post_id", "date", "source", *[
        c for old, short in names.items() for c in (F.col("old")[old].alias(f"old_{short}"), F.col(old).alias(f"new_{short}"))])


def real_author() -> Column:
    """The author, null for posts that name none."""
    return F.when(F.col("author") != "", F.col("author"))


def review_queue(history: DataFrame, lexicon: Lexicon = DEFAULT) -> DataFrame:
    """Texts that need review, each once, the most toxic and then the most repeated first.

    Posts with the same cleaned text are one entry. Its analysis depends on the cleaned text alone, so any post
    of it will do.
    """
    scored = C.with_scores(history.select("text", "author", "processed_at"), lexicon)
    entries = scored.filter("needs_review").groupBy("cleaned").agg(
        *[F.first(c).alias(c) for c in ("toxicity_score", "hate_words", "terruco_matches", "discrimination_types")],
        F.count(F.lit(1)).alias("posts"), F.count_distinct(real_author()).alias("authors"),
        F.min("processed_at").alias("first_seen"), F.max("processed_at").alias("last_seen")).withColumnRenamed("cleaned", "text")
    ranked = with_position(entries, [F.desc("toxicity_score"), F.desc("posts"), F.col("text")], "rank")
    return ranked.select("rank", *entries.columns)


def weekly_polarization(history: DataFrame, lexicon: Lexicon = DEFAULT) -> DataFrame:
    """Authors per political side and week, and how one-sided they are; every author counts the same."""
    posts = C.with_scores(history.filter(F.col("date").isNotNull() & real_author().isNotNull()).select("date", "author", "text"), lexicon)
    per = posts.groupBy(F.date_trunc("week", "date").cast("date").alias("week"), "author").agg(
        F.sum("left_hits").alias("l"), F.sum("right_hits").alias("r")).filter("l + r > 0")
    index = F.abs(F.col("l") - F.col("r")) / (F.col("l") + F.col("r"))
    return per.groupBy("week").agg(
        F.count(F.lit(1)).alias("authors"), F.count_if(F.expr("l > r")).alias("left_authors"), F.count_if(F.expr("r > l")).alias("right_authors"),
        F.count_if(index == 1).alias("one_sided"), F.avg(index).alias("avg_index"))
