"""Jobs over the stored history of classified posts, and over what feeds it.

The history is merged from the classified topic and the JSON-lines archive, see :mod:`vigia.operators.archive`.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.operators import archive as A
from vigia.operators import attacks, campaigns, delivery
from vigia.operators import hate_model as H
from vigia.operators.history import dedup_posts
from vigia.plans import inputs
from vigia.session import work_path
from vigia.sources.dated import read_dated, replace_dates


def _values(spark: SparkSession, root: str) -> DataFrame:
    """What the topic and the archive hold, with places."""
    return A.topic_values(inputs.table(spark, root, "classified_topic")).union(A.file_values(inputs.table(spark, root, "classified_files")))


def _history(spark: SparkSession, root: str) -> DataFrame:
    """The history as a merge into an empty table would store it."""
    return A.consolidate(_values(spark, root))


def consolidate_history(spark: SparkSession, root: str, store: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Merge the classified topic and the archive into the history at ``store`` and return it.

    Unreadable values go to the table at ``quarantine`` with the place they came from. Both are new tables below the work
    folder by default. A second run over the same input changes neither.
    """
    store, quarantine = store or work_path(spark, "history", unique=True), quarantine or work_path(spark, "history-quarantine", unique=True)
    values = _values(spark, root)
    A.merge_history(spark, store, values)
    A.merge_rejected(spark, quarantine, values)
    return read_dated(spark, store, A.HISTORY)


def relabel_history(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Classify the stored history anew and report the posts whose verdict changes.

    With ``store``, the history there is read and replaced as a whole; otherwise one is merged from the topic and the
    archive first.
    """
    if store is None:
        store = work_path(spark, "history", unique=True)
        consolidate_history(spark, root, store)
    path = work_path(spark, "relabelled", unique=True)
    A.relabelled(read_dated(spark, store, A.HISTORY)).write.parquet(path)
    renewed = spark.read.parquet(path)
    replace_dates(spark, store, renewed.drop("old"))
    return A.changed_verdicts(renewed)


def review_queue(spark: SparkSession, root: str) -> DataFrame:
    """The moderators' queue: texts that need review, most toxic and most repeated first."""
    return A.review_queue(_history(spark, root))


def weekly_polarization(spark: SparkSession, root: str) -> DataFrame:
    """Authors on each political side per week, to see whether the debate polarizes."""
    return A.weekly_polarization(_history(spark, root))


def copy_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Groups of nearly equal posts by three or more accounts, to expose coordinated attacks."""
    return campaigns.copy_campaigns(_history(spark, root))


def emerging_terms(spark: SparkSession, root: str) -> DataFrame:
    """Words and phrases whose use jumps from one day to the next, before any vocabulary lists them."""
    return attacks.emerging_terms(_history(spark, root))


def attacked_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts that hateful posts mention, to find the people under attack."""
    posts = inputs.table(spark, root, "raw_posts")
    return attacks.attacked_accounts(dedup_posts(posts, ("post_id", "text", "author", "broker_ts")))


def incident_report(spark: SparkSession, root: str) -> DataFrame:
    """Burst alerts that follow each other joined into incidents, so that a surge is one case."""
    return attacks.incident_report(inputs.posts(spark, root))


def delivery_audit(spark: SparkSession, root: str, replay: str | None = None) -> DataFrame:
    """Received, classified, missing and repeated posts per raw topic and hour.

    The raw message of each missing post is written once to the new folder ``replay``, by default below the work folder.
    """
    path = work_path(spark, "audited-posts", unique=True)
    delivery.audited_posts(inputs.table(spark, root, "wire_messages"), inputs.table(spark, root, "classified_topic")).write.parquet(path)
    posts = spark.read.parquet(path)
    delivery.messages_to_replay(posts).write.parquet(replay or work_path(spark, "replay", unique=True))
    return delivery.delivery_audit(posts)


def hate_model(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Train the hate classifier, save it to the new folder ``model`` and set its verdicts on unseen tweets beside the lexicon's."""
    tweets = H.annotated(inputs.table(spark, root, "labelled_tweets"))
    unseen = H.held_out(F.col("tweet_id"))
    path = model or work_path(spark, "hate-model", unique=True)
    H.fit_hate_model(tweets.filter(~unseen)).save(path)
    return H.score_texts(tweets.filter(unseen), PipelineModel.load(path), ["tweet_id", "gold"])


def score_history(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """The saved classifier's verdict on every post of the history beside the lexicon's.

    Without a ``model`` folder, the classifier is trained and saved first, as :func:`hate_model` does.
    """
    if model is None:
        model = work_path(spark, "hate-model", unique=True)
        hate_model(spark, root, model)
    return H.score_texts(_history(spark, root), PipelineModel.load(model), ["post_id", "date", "source"])


def lexicon_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Words typical of hateful tweets that the hate lexicon lacks."""
    return H.lexicon_gaps(H.annotated(inputs.table(spark, root, "labelled_tweets")))
