"""JSON-lines history and corpus files, the classified topic, and report documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.schemas import CLASSIFIED, CLASSIFIED_FIELDS, CORPUS
from vigia.sources.fs import exists, write_small_text
from vigia.sources.topics import CLASSIFIED_TOPIC, json_value, parse_whole_json, read_topics_bounded

# Timestamps in JSON records: ISO-8601 with offset, fraction of up to six digits optional.
ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def decode_classified(values: DataFrame, col: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Decode JSON classified records with the fixed schema: unknown fields ignored, wrong-typed
    fields null, values that are not JSON objects dropped. Columns in ``keep`` come first."""
    v = parse_whole_json(F.col(col))
    objects = values.filter(F.schema_of_variant(v).startswith("OBJECT"))
    options = {"mode": "PERMISSIVE", "timestampFormat": ISO_TIMESTAMP}
    parsed = objects.select(*keep, F.from_json(F.col(col), CLASSIFIED, options).alias("r"))
    return parsed.select(*keep, "r.*")


def earliest_record(df: DataFrame, fields: Sequence[str], also: dict[str, Column] | None = None) -> DataFrame:
    """One whole record per ``post_id``: the one with the earliest ``processed_at``, records without a time last.

    A ``min_by``, which combines before the shuffle, so that an id with very many records is no burden. ``also`` are
    further aggregates over all records of the post.
    """
    order = F.struct(F.col("processed_at").isNull(), F.col("processed_at"))
    best = F.min_by(F.struct(*fields), order).alias("_r")
    more = [v.alias(k) for k, v in (also or {}).items()]
    return df.groupBy("post_id").agg(best, *more).select("post_id", *(also or {}), "_r.*")


def latest_per_post(df: DataFrame) -> DataFrame:
    """Drop null ids and keep one record per post, see :func:`earliest_record`."""
    return earliest_record(df.filter(F.col("post_id").isNotNull()), [c for c in df.columns if c != "post_id"])


def read_classified_topic(spark: SparkSession, bootstrap: str | None = None, store: str | None = None,
                          topic: str = CLASSIFIED_TOPIC, deduplicate: bool = True) -> DataFrame:
    """Bounded read of the whole classified topic, typed and deduplicated by post id."""
    records = read_topics_bounded(spark, [topic], bootstrap, store)
    typed = decode_classified(records)
    return latest_per_post(typed) if deduplicate else typed


def read_classified_files(spark: SparkSession, path: str, deduplicate: bool = True) -> DataFrame:
    """The classified JSON-lines history below ``path`` (any depth), typed and deduplicated.

    Files still being written (names starting with '.' or '_') are not read; blank and malformed
    lines are dropped. Fails when the folder holds no finished file.
    """
    if not exists(spark, path):
        raise FileNotFoundError(f"no finished classified files below {path}")
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    if not lines.inputFiles():
        raise FileNotFoundError(f"no finished classified files below {path}")
    typed = decode_classified(lines)
    return latest_per_post(typed) if deduplicate else typed


def load_classified(spark: SparkSession, mode: str = "auto", files: str | None = None,
                    bootstrap: str | None = None, store: str | None = None) -> DataFrame:
    """The classified history from the topic, the files, or (``auto``) the topic when it yields a
    row, else the files. ``data_source`` names what was used; no data gives an empty frame."""
    empty = spark.createDataFrame([], CLASSIFIED).select(
        F.lit("topic").alias("data_source"), *CLASSIFIED_FIELDS).limit(0)

    def from_topic() -> DataFrame:
        return read_classified_topic(spark, bootstrap, store).select(
            F.lit("topic").alias("data_source"), *CLASSIFIED_FIELDS)

    def from_files() -> DataFrame:
        try:
            df = read_classified_files(spark, files) if files else None
        except FileNotFoundError:
            df = None
        if df is None:
            return empty
        return df.select(F.lit("files").alias("data_source"), *CLASSIFIED_FIELDS)

    if mode == "topic":
        return from_topic() if (bootstrap or store) else empty
    if mode == "files":
        return from_files()
    if mode != "auto":
        raise ValueError("mode must be 'topic', 'files' or 'auto'")
    if bootstrap or store:
        topic = from_topic()
        if not topic.isEmpty():
            return topic
    return from_files()


def write_jsonl(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write rows as JSON lines (nulls kept as JSON null, timestamps as ISO-8601 text)."""
    df.write.mode(mode).option("ignoreNullFields", "false").option(
        "timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").option("compression", "none").json(path)


def read_corpus_jsonl(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """The corpus from the first path that yields at least one well-formed record.

    Blank lines and lines that are not JSON objects are skipped; absent fields are null.
    """
    for path in paths:
        if not exists(spark, path):
            continue
        raw = spark.read.text(path)
        v = parse_whole_json(F.col("value"))
        objects = raw.filter(F.schema_of_variant(v).startswith("OBJECT"))
        if objects.isEmpty():
            continue
        return objects.select(F.from_json("value", CORPUS).alias("r")).select("r.*")
    return spark.createDataFrame([], CORPUS)


def read_labelled_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Annotated tweets from a tab-separated file with columns ``id, text, HS, TR, AG`` (a header
    line is expected), as the landed annotated-tweet table (all fields as text)."""
    schema = "tweet_id string, text string, hs string, tr string, ag string"
    return (spark.read.schema(schema).option("sep", "\t").option("header", "true")
            .option("quote", "\u0000").option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false").csv(path))


def write_report(doc: DataFrame, folder: str, name: str) -> str:
    """Replace the file ``name`` under ``folder`` by the one row of ``doc`` as a JSON document; returns its path.

    A report holds totals and bounded lists, so it is small however large the history is.
    """
    path = f"{folder.rstrip('/')}/{name}"
    write_small_text(doc.sparkSession, path, doc.select(json_value(doc.columns)).first()[0] + "\n")
    return path
