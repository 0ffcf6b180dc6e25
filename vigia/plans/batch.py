"""Batch jobs over the deduplicated, classified history of the raw posts."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.operators import history as H
from vigia.operators import reports as R
from vigia.operators.classify import classify_topics
from vigia.operators.common import explode_present
from vigia.plans import inputs
from vigia.session import reliable_checkpoint, work_path
from vigia.sources.files import write_report
from vigia.sources.fs import remove_own


REPORT_FILES = {
    "historical": "historical_hate_report.json",
    "keywords": "tfidf_keywords.json",
    "graph": "cooccurrence_graph.json",
    "parties": "sentiment_by_party.json",
    "users": "user_profiles.json",
}


def reported(doc: DataFrame, report: str, out: str | None) -> DataFrame:
    """Write a report document to its file in ``out``, by default a new folder below the work folder, and return it."""
    doc = reliable_checkpoint(doc)
    write_report(doc, out or work_path(doc.sparkSession, "reports", unique=True), REPORT_FILES[report])
    return doc


def dedup_posts(spark: SparkSession, root: str) -> DataFrame:
    """One delivery per post id: the earliest by broker time, partition and offset."""
    return H.dedup_posts(inputs.table(spark, root, "raw_posts"))


def history_totals(spark: SparkSession, root: str) -> DataFrame:
    """Headline totals of the deduplicated classified history."""
    return H.history_totals(inputs.history(spark, root, columns=()))


def history_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Posts, hate posts and mean toxicity per platform."""
    return H.history_by_source(inputs.history(spark, root, columns=("source",)))


def daily_trend(spark: SparkSession, root: str) -> DataFrame:
    """Posts, hate posts and mean toxicity per UTC processing date."""
    return H.daily_trend(inputs.history(spark, root, columns=()))


def hourly_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Posts and hate posts per hour of day."""
    return H.hourly_distribution(inputs.history(spark, root, columns=()))


def historical_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The historical hate report document (totals, per platform, per day, per hour), written to ``historical_hate_report.json`` in ``out``."""
    return reported(H.historical_report(inputs.history(spark, root, columns=("source",))), "historical", out)


def top_keywords(spark: SparkSession, root: str) -> DataFrame:
    """The 50 most frequent raw words of hate posts (stop words and short words excluded)."""
    return R.top_keywords(inputs.history(spark, root, columns=()))


def tfidf_features(spark: SparkSession, root: str) -> DataFrame:
    """Per-term TF-IDF of every hate post, IDF fitted on all hate posts."""
    return R.tfidf_features(inputs.history(spark, root, columns=()))


def tfidf_hashed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Hashed 2,000-feature TF-IDF vectors of hate posts from the MLlib pipeline."""
    return R.tfidf_hashed_vectors(inputs.history(spark, root, columns=()))


def keyword_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The keyword report document: corpus size, hate documents, top keywords, written to ``tfidf_keywords.json`` in ``out``."""
    return reported(R.keyword_report(inputs.history(spark, root, columns=())), "keywords", out)


def cooccurrence_edges(spark: SparkSession, root: str) -> DataFrame:
    """Posts per pair of target terms found together."""
    return R.cooccurrence_edges(inputs.history(spark, root, columns=()))


def cooccurrence_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Target terms of the co-occurrence graph with weighted degree."""
    return R.cooccurrence_nodes(R.cooccurrence_edges(inputs.history(spark, root, columns=())))


def cooccurrence_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The co-occurrence graph document (nodes and weighted edges), written to ``cooccurrence_graph.json`` in ``out``."""
    return reported(R.cooccurrence_report(R.cooccurrence_edges(inputs.history(spark, root, columns=()))), "graph", out)


def term_graph_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected groups of terms in the co-occurrence graph."""
    edges = R.cooccurrence_edges(inputs.history(spark, root, columns=()))
    return R.term_graph_components(edges)


def party_mentions(spark: SparkSession, root: str) -> DataFrame:
    """One row per post and party it mentions, with sentiment label and toxicity."""
    return R.party_mentions(inputs.history(spark, root, columns=())).drop("toxicity_th", "processed_at")


def party_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Per-party mention counts by sentiment, mean toxicity and negativity rate, most toxic first."""
    return R.party_sentiment(R.party_mentions(inputs.history(spark, root, columns=())))


def party_sentiment_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The sentiment-by-party document, written to ``sentiment_by_party.json`` in ``out``."""
    mentions = R.party_mentions(inputs.history(spark, root, columns=()))
    return reported(R.party_sentiment_report(R.party_sentiment(mentions)), "parties", out)


def party_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily mentions, negativity and mean toxicity per party over the deduplicated history."""
    return R.party_trend(R.party_mentions(inputs.history(spark, root, columns=())))


def user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Per-author activity and toxicity profile."""
    return R.user_profiles(inputs.history(spark, root, columns=("author", "source"))).drop("_tox_th")


def user_risk_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per-author risk score from toxicity and the shares of hate and terror-branding posts."""
    return R.user_risk_scores(R.user_profiles(inputs.history(spark, root, columns=("author", "source"))))


def high_risk_users(spark: SparkSession, root: str) -> DataFrame:
    """The 100 highest-risk authors above 0.4 with their global rank."""
    history = inputs.history(spark, root, columns=("author", "source"))
    return R.high_risk_users(R.user_risk_scores(R.user_profiles(history)))


def gold_label_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Hate rate and mean toxicity per gold label carried by replayed posts (label vs lexicon)."""
    hist = inputs.history(spark, root, extra=("metadata",), columns=())
    labelled = hist.withColumn("gold_label", F.col("metadata.gold_label")).filter(
        F.col("gold_label").isNotNull() & (F.col("gold_label") != ""))
    n = F.count(F.lit(1))
    hate = F.count_if(F.col("is_hate_speech"))
    return labelled.groupBy("gold_label").agg(
        n.alias("posts"), hate.alias("hate_posts"),
        (hate.cast("double") / n.cast("double")).alias("hate_share"),
        (F.sum("toxicity_th").cast("double") / (n.cast("double") * 1000.0)).alias("avg_toxicity"))


def topic_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Hate share and mean toxicity of posts per campaign topic (a post counts in each topic)."""
    hist = classify_topics(inputs.history(spark, root, columns=()))
    n = F.count(F.lit(1))
    rows = explode_present(hist, F.col("topics"), "topic", "is_hate_speech", "is_terruco",
                           "toxicity_th")
    return rows.groupBy("topic").agg(
        n.alias("posts"),
        F.count_if(F.col("is_hate_speech")).alias("hate_posts"),
        F.count_if(F.col("is_terruco")).alias("terruco_posts"),
        (F.sum("toxicity_th").cast("double") / (n.cast("double") * 1000.0)).alias("avg_toxicity"))


def persisted_history(spark: SparkSession, root: str, path: str) -> DataFrame:
    """The classified history loaded once, deduplicated and written to ``path``, so the reports share
    one scan and one classification and survive the loss of executors. The cleaned forms of the text,
    which no report reads, are left out."""
    inputs.history(spark, root).drop("cleaned", "folded").write.parquet(path)
    return spark.read.parquet(path)


def five_reports(history: DataFrame) -> dict[str, DataFrame]:
    """The five report documents from one classified history."""
    profiles = R.user_risk_scores(R.user_profiles(history))
    return {
        "historical": H.historical_report(history),
        "keywords": R.keyword_report(history),
        "graph": R.cooccurrence_report(R.cooccurrence_edges(history)),
        "parties": R.party_sentiment_report(R.party_sentiment(R.party_mentions(history))),
        "users": R.user_report(profiles),
    }


def batch_report_cycle(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One refresh of the five batch reports from one deduplicated load; each report file is
    replaced, and the stored history is deleted once all are written. Returns (report, file, records)
    for the reports written."""
    folder = out or work_path(spark, "reports")
    path = work_path(spark, "history", unique=True)
    try:
        rows = write_reports(five_reports(persisted_history(spark, root, path)), folder)
    finally:
        remove_own(spark, path)
    return spark.createDataFrame(rows, "report string, file string, records bigint")


def write_reports(reports: dict[str, DataFrame], folder: str) -> list[tuple[str, str, int]]:
    """Write each report to its file below ``folder``; returns name, file and number of documents."""

    def publish(name: str) -> tuple[str, str, int]:
        path = write_report(reports[name], folder, REPORT_FILES[name])
        return name, REPORT_FILES[name], reports[name].sparkSession.read.json(path).count()

    # The reports are independent small jobs over the shared history; submitting them together
    # lets the scheduler fill the cluster instead of running one narrow job at a time.
    with ThreadPoolExecutor(max_workers=len(reports)) as pool:
        return list(pool.map(publish, list(reports)))


def report_digest(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard digest of the five report documents."""
    from vigia.operators.serving import report_digest as digest

    reports = five_reports(persisted_history(spark, root, work_path(spark, "history", unique=True)))
    return digest(reports["historical"], reports["keywords"], reports["graph"], reports["parties"],
                  reports["users"])
