"""Corpus and ingestion jobs over the landed source tables (manifest datasets, comment pages,
polled statuses, chat lines, annotated tweets)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.operators import classify as C
from vigia.operators import corpus as K
from vigia.operators import ingest as I
from vigia.plans import inputs
from vigia.schemas import CORPUS
from vigia.session import work_path
from vigia.sources.files import write_jsonl
from vigia.sources.topics import publish_rows


def _manifest_rows(spark: SparkSession, root: str) -> DataFrame:
    manifest = inputs.table(spark, root, "dataset_manifest")
    seeds = inputs.table(spark, root, "seed_texts")
    return K.read_manifest_datasets(manifest, seeds)


def read_manifest_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Every manifest dataset's text column with its source tag and optional label."""
    return _manifest_rows(spark, root)


def prepare_text(spark: SparkSession, root: str) -> DataFrame:
    """Manifest texts with white space collapsed, short ones dropped and long ones cut at a word."""
    return K.prepare_text(_manifest_rows(spark, root))


def filter_spanish(spark: SparkSession, root: str) -> DataFrame:
    """Prepared texts that look Spanish, with their marker counts."""
    return K.filter_spanish(K.prepare_text(_manifest_rows(spark, root)))


def dedup_texts(spark: SparkSession, root: str) -> DataFrame:
    """Spanish manifest texts deduplicated ignoring case, earliest in manifest order first."""
    return K.dedup_texts(K.filter_spanish(K.prepare_text(_manifest_rows(spark, root))))


def cap_per_source(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated manifest texts with each entry's row cap applied in manifest order."""
    rows = K.filter_spanish(K.prepare_text(_manifest_rows(spark, root)))
    caps = K.manifest_entries(inputs.table(spark, root, "dataset_manifest"))
    return K.cap_per_source(rows, caps)


def corpus_records(spark: SparkSession, root: str) -> DataFrame:
    """Capped manifest texts as corpus records with hash-derived ids and stand-in authors."""
    return K.corpus_records(cap_per_source(spark, root))


def reddit_bulk_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Bulk Reddit comments as Spanish corpus records, first copy of each text only."""
    return K.reddit_bulk_corpus(inputs.table(spark, root, "reddit_pages")).drop("text_hash")


def reddit_bulk_corpus_lax(spark: SparkSession, root: str) -> DataFrame:
    """Every non-deleted bulk Reddit comment with its score."""
    return K.reddit_bulk_corpus_lax(inputs.table(spark, root, "reddit_pages"))


def _built(spark: SparkSession, root: str) -> DataFrame:
    return K.build_corpus(inputs.table(spark, root, "dataset_manifest"),
                          inputs.table(spark, root, "seed_texts"),
                          inputs.table(spark, root, "reddit_pages"))


def corpus_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The deduplicated Spanish corpus from the manifest datasets and bulk comments.

    It is written as JSON lines to the new folder ``out``, by default below the work folder, and read from there.
    """
    path = out or work_path(spark, "corpus", unique=True)
    write_jsonl(_built(spark, root), path, mode="errorifexists")
    return spark.read.schema(CORPUS).json(path)


def corpus_summary(spark: SparkSession, root: str) -> DataFrame:
    """Kept corpus records per origin and in total."""
    return K.corpus_summary(_built(spark, root))


def corpus_replay(spark: SparkSession, root: str, rounds: int = 1, store: str | None = None) -> DataFrame:
    """The corpus published as raw posts, one message per record and round, each to the topic of its platform."""
    return publish_rows(K.corpus_replay(_built(spark, root), rounds), store or _topics(spark), key="post_id")


def html_to_text(spark: SparkSession, root: str) -> DataFrame:
    """Mastodon status HTML as plain text."""
    statuses = inputs.table(spark, root, "mastodon_statuses", spread_out=True)
    return I.html_to_text(statuses).select("status_id", "fetched_at", "text")


def _topics(spark: SparkSession) -> str:
    return work_path(spark, "topics", unique=True)


def mastodon_ingest(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Publish polled Mastodon statuses as raw posts, each status once. Those that the topics at ``store`` hold are not sent again."""
    posts = I.mastodon_to_posts(inputs.table(spark, root, "mastodon_statuses", spread_out=True))
    return publish_rows(posts, store or _topics(spark), "raw-tweets", "post_id", once=True)


def reddit_ingest(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Publish fetched Reddit comments as raw posts. Those that the topics at ``store`` hold are not sent again."""
    return publish_rows(I.reddit_to_posts(inputs.table(spark, root, "reddit_pages")), store or _topics(spark), "raw-comments", "post_id", once=True)


def chat_ingest(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Publish chat-server lines as raw posts, one per channel message, without a key."""
    return publish_rows(I.chat_to_posts(inputs.table(spark, root, "chat_lines")), store or _topics(spark), "raw-comments")


def read_labelled_tsv(spark: SparkSession, root: str) -> DataFrame:
    """Annotated tweets as corpus rows with hate and aggressiveness flags."""
    return I.labelled_tweets_to_corpus(inputs.table(spark, root, "labelled_tweets"))


def lexicon_gold_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How well the hate lexicon agrees with human hate-speech labels on annotated tweets."""
    tweets = inputs.table(spark, root, "labelled_tweets", spread_out=True).filter(
        F.col("hs").isin("0", "1"))
    scored = C.with_scores(tweets.withColumn("text", F.coalesce(F.col("text"), F.lit(""))))
    labelled = scored.select(F.col("is_hate_speech").alias("predicted"),
                             (F.col("hs") == "1").alias("gold"))
    return I.lexicon_agreement(labelled)


def corpus_job(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Build the corpus, write it as JSON lines to ``out`` (replacing it) and return the kept
    records per origin and in total."""
    built = _built(spark, root)
    write_jsonl(built, out, mode="overwrite")
    return K.corpus_summary(spark.read.schema(built.schema).json(out))
