"""Classified history: one delivery per post, classified once, and the historical breakdowns.

The history is the deduplicated post table with the analysis columns and ``processed_at``. Every
report aggregates it with partial (map-side) aggregation, so a hot platform, day or author never
moves all of its rows through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.functions.numeric import div_round, scaled
from vigia.lexicon import DEFAULT, Lexicon
from vigia.operators import classify as C

POST_COLUMNS = ("post_id", "text", "source", "origin", "author", "timestamp", "topic",
                "kafka_partition", "kafka_offset", "broker_ts")
DELIVERY_ORDER = ("broker_ts", "kafka_partition", "kafka_offset")


def dedup_posts(df: DataFrame, columns=POST_COLUMNS, order=DELIVERY_ORDER) -> DataFrame:
    """One row per non-null ``post_id``: the earliest delivery by (broker_ts, partition, offset).

    ``''`` is an ordinary id. Implemented as a ``min_by`` aggregation, which combines map-side, so
    a key with millions of redeliveries (or all the empty ids) is reduced before the shuffle.
    """
    keyed = df.filter(F.col("post_id").isNotNull())
    others = [c for c in columns if c != "post_id"]
    best = F.min_by(F.struct(*[F.col(c) for c in others]), F.struct(*[F.col(c) for c in order]))
    return keyed.groupBy("post_id").agg(best.alias("_row")).select("post_id", *[
        F.col("_row")[c].alias(c) for c in others])


def classified_history(posts: DataFrame, lexicon: Lexicon = DEFAULT, deduplicate: bool = True,
                       extra: tuple[str, ...] = (), columns: tuple[str, ...] | None = None) -> DataFrame:
    """Deduplicated posts with the flat analysis columns; ``processed_at`` is the broker time.

    ``columns`` limits the post columns carried through the deduplication (the scan then reads only
    those and the ordering key), since a column nested in the kept row cannot be pruned later.
    """
    wanted = POST_COLUMNS if columns is None else columns
    keep = tuple(dict.fromkeys(("post_id", "text", "broker_ts", *wanted, *extra)))
    base = dedup_posts(posts, keep) if deduplicate else posts
    scored = C.with_scores(base, lexicon)
    return scored.withColumn("processed_at", F.col("broker_ts"))


def _src(col: str = "source") -> Column:
    return F.coalesce(F.col(col), F.lit("unknown"))


def _mean_toxicity(total: Column) -> Column:
    """Mean toxicity from the exact sum of thousandths; one final rounding to double."""
    return F.sum("toxicity_th").cast("double") / (total.cast("double") * 1000.0)


def history_totals(history: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    return history.agg(
        n.alias("total_records"),
        F.count_if(F.col("is_hate_speech")).alias("hate_speech_total"),
        F.count_if(F.col("is_terruco")).alias("terruco_total"),
        F.coalesce(_mean_toxicity(n), F.lit(0.0)).alias("avg_toxicity_global"),
    )


def history_by_source(history: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    return history.groupBy(_src().alias("source")).agg(
        n.alias("total"),
        F.count_if(F.col("is_hate_speech")).alias("hate_count"),
        _mean_toxicity(n).alias("avg_toxicity"),
    )


def daily_trend(history: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    return history.groupBy(F.to_date("processed_at").alias("date")).agg(
        n.alias("total"),
        F.count_if(F.col("is_hate_speech")).alias("hate_count"),
        _mean_toxicity(n).alias("avg_toxicity"),
    ).orderBy("date")


def hourly_distribution(history: DataFrame) -> DataFrame:
    return history.groupBy(F.hour("processed_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("is_hate_speech")).alias("hate_count"),
    ).orderBy("hour")


def history_breakdowns(history: DataFrame) -> DataFrame:
    """Totals per platform, per UTC date, per hour of day and overall, in one aggregation.

    Grouping sets expand each row once per breakdown before a single map-side combined
    aggregation, so the history is read and classified once for all four.
    """
    keyed = history.select(_src().alias("source"), F.to_date("processed_at").alias("date"),
                           F.hour("processed_at").alias("hour"), "is_hate_speech", "is_terruco",
                           "toxicity_th")
    return keyed.groupingSets([["source"], ["date"], ["hour"], []], "source", "date", "hour").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("is_hate_speech")).alias("hate"),
        F.count_if(F.col("is_terruco")).alias("terruco"),
        F.sum("toxicity_th").alias("tox_th"),
    )


def historical_report(history: DataFrame, data_source: str = "real") -> DataFrame:
    """The historical hate report as one row: totals plus per-platform, daily and hourly arrays.

    One grouping-sets aggregation yields every breakdown (a few hundred rows at most: platforms,
    days and 24 hours); one global aggregation nests them into the document.
    """
    parts = history_breakdowns(history)
    # grouping_id bits: source, date, hour (1 = rolled up).
    by_source, by_date, by_hour, overall = 3, 5, 6, 7
    mean = F.col("tox_th").cast("double") / (F.col("n").cast("double") * 1000.0)

    def nested(gid: int, key: str, fields: list) -> Column:
        item = F.struct(F.col(key).alias("_k"), F.struct(*fields).alias("v"))
        picked = F.collect_list(F.when(F.col("gid") == gid, item))
        return F.transform(F.sort_array(picked), lambda x: x["v"])

    total = F.col("gid") == overall
    doc = parts.agg(
        F.coalesce(F.max(F.when(total, F.col("n"))), F.lit(0)).cast("long").alias("total_records"),
        F.coalesce(F.max(F.when(total, F.col("hate"))), F.lit(0)).cast("long").alias("hate_speech_total"),
        F.coalesce(F.max(F.when(total, F.col("terruco"))), F.lit(0)).cast("long").alias("terruco_total"),
        F.coalesce(F.max(F.when(total, mean)), F.lit(0.0)).alias("avg_toxicity_global"),
        nested(by_source, "source", [F.col("source"), F.col("n").alias("total"),
                                     F.col("hate").alias("hate_count"), mean.alias("avg_toxicity")])
        .alias("by_source"),
        nested(by_date, "date", [F.col("date"), F.col("n").alias("total"),
                                 F.col("hate").alias("hate_count"), mean.alias("avg_toxicity")])
        .alias("daily_trend"),
        nested(by_hour, "hour", [F.col("hour"), F.col("n").alias("total"),
                                 F.col("hate").alias("hate_count")]).alias("hourly_distribution"),
    )
    return doc.select(F.lit(data_source).alias("data_source"), "*")


def materialize(df: DataFrame, columns: tuple[str, ...] | list[str]) -> DataFrame:
    """Write the given columns once to the shared checkpoint folder and read them back.

    Used where one report reads the same classified rows several times: the deduplication and
    classification run once, and the reread survives the loss of executors.
    """
    from vigia.session import reliable_checkpoint

    return reliable_checkpoint(df.select(*columns))


def mean_toxicity_rounded(total: Column, decimals: int = 3) -> Column:
    """Mean toxicity rounded half away from zero, exactly, from the sum of thousandths."""
    scale = 10 ** decimals
    return scaled(div_round(F.sum("toxicity_th") * scale, total * 1000), scale)
