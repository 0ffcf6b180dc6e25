"""Loading the inputs of the named jobs from a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigia.lexicon import DEFAULT, Lexicon
from vigia.operators.history import classified_history
from vigia.session import apply_recommended
from vigia.sources.tables import read_table, spread


def posts(spark: SparkSession, root: str) -> DataFrame:
    """The raw post table (posts as landed from the two raw topics)."""
    apply_recommended(spark)
    return spread(read_table(spark, root, "raw_posts"))


def history(spark: SparkSession, root: str, lexicon: Lexicon = DEFAULT,
            extra: tuple[str, ...] = (), columns: tuple[str, ...] | None = None) -> DataFrame:
    """The deduplicated, classified history of the raw posts (``processed_at`` = broker time).

    ``columns`` names the post columns a job needs besides id, text and broker time.
    """
    apply_recommended(spark)
    return classified_history(read_table(spark, root, "raw_posts"), lexicon, extra=extra,
                              columns=columns)


def table(spark: SparkSession, root: str, name: str, spread_out: bool = False) -> DataFrame:
    apply_recommended(spark)
    df = read_table(spark, root, name)
    return spread(df) if spread_out else df
