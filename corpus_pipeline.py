"""Preparation of a training corpus: filter, deduplicate, decontaminate, anonymise, tokenize.

Each stage takes (spark, docs, folder of tables) and returns what it keeps. :func:`run` applies them in order,
writing every stage's result to the shared work folder, so that a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.llm import leaks, near_copies, personal, tokens, toxicity
from vigia.llm.shared import stored
from vigia.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that a network trained on the labelled ones does not judge toxic."""
    labels = read_table(spark, root, "labels")
    return toxicity.without_toxic(docs, toxicity.train_on(docs, labels))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return leaks.without_leaks(docs, read_table(spark, root, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with personal data replaced by stand-ins and the character counts brought up to date."""
    replaced = personal.replace_personal_data(docs, personal.RELEASE_KEY)
    return replaced.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, and the bytes they decode to."""
    return tokens.encode_texts(docs, tokens.read_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", replace_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table below ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"corpus-{name}")
    return docs
