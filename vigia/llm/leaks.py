"""Benchmark decontamination: find test passages in training documents and take the documents out.

The word windows of all benchmark items form a hash set that travels with the plan. Every document's
word positions are scanned against it, each hit is compared word by word with the benchmark window,
and the documents (or only their counts and spans) are reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.llm.shared import bound, normal_words, numbered, starts
from vigia.sources.tables import read_table

#: Largest number of window hashes shipped inside the plan.
SET_LIMIT = 50_000
#: Largest number of window hashes broadcast as a table of two numbers each, some 100 MB. A larger benchmark is joined by shuffle.
BROADCAST_LIMIT = 5_000_000


def _covered(spans: Column) -> Column:
    """Words inside at least one of the sorted (start, length) spans."""
    zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))

    def add(acc, s):
        end = s["pos"] + s["len"]
        return F.struct((acc["n"] + F.greatest(F.lit(0), end - F.greatest(acc["end"], s["pos"]))).alias("n"),
                        F.greatest(acc["end"], end).alias("end"))

    return F.aggregate(spans, zero, add)["n"]


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id",
               text_col: str = "text", item_col: str = "item_id", item_text: str = "text") -> DataFrame:
    """Where benchmark passages occur in each document.

    Returns one row per row of ``docs``: the id, ``n_words``, ``n_hit`` (words inside a matching
    window), ``spans`` (sorted starts and lengths), ``items`` (ids of the items found, as sorted
    strings) and ``contaminated``. A window is ``window`` consecutive words of an item; an item with
    fewer words is one window, an item without words none. Null texts have no words, items
    without an id count as hits but are not listed, an empty benchmark gives no hits.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), normal_words(F.col(item_text)).alias("w"))
    windows = items.filter(F.size("w") > 0).select("item", F.explode(F.transform(
        starts(F.greatest(F.size("w") - window + 1, F.lit(1))),
        lambda i: F.slice("w", i + 1, window))).alias("passage"))
    # A window is looked up by its length and hash, so one short item doesn't make single words suspicious.
    windows = windows.select("item", "passage", F.size("passage").alias("len"), F.xxhash64("passage").alias("head"))
    heads = windows.select("len", "head").distinct()
    lengths = [r[0] for r in heads.select("len").distinct().orderBy("len").collect()]
    known = heads.limit(SET_LIMIT + 1).collect()
    small = len(known) <= SET_LIMIT

    words = bound(docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), text_col),
                  w=normal_words(F.col(text_col)))

    def looked_up(length: int) -> Column:
        """Places of this many words, only those that may match if the hashes fit in the plan."""
        places = starts(F.size("w") - length + 1)
        if small:
            hashes = [r["head"] for r in known if r["len"] == length]
            places = F.filter(places, lambda i: F.xxhash64(F.slice("w", i + 1, length)).isin(hashes))
        return F.transform(places, lambda i: F.struct(i.alias("pos"), F.slice("w", i + 1, length).alias("seen")))

    # The last entry stands for the document itself, which stays without a match, too.
    none = F.array(F.lit(None).cast("struct<pos:int,seen:array<string>>"))
    seen = words.select("id", "row", F.size("w").alias("n_words"), F.explode(F.concat(*map(looked_up, lengths), none)).alias("at"))
    seen = seen.select("id", "row", "n_words", "at.*")
    # Documents have hashes of their own, or they would all meet in one task.
    seen = seen.withColumns({"len": F.coalesce(F.size("seen"), F.lit(-1)), "head": F.coalesce(F.when(
        F.col("seen").isNotNull(), F.xxhash64("seen")), F.xxhash64("row"))})
    if not small:
        flagged = heads.withColumn("known", F.lit(True))
        few = heads.count() <= BROADCAST_LIMIT
        seen = seen.join(F.broadcast(flagged) if few else flagged, ["len", "head"], "left").filter("known or seen is null").drop("known")
    right = windows.withColumnRenamed("head", "_head").drop("len")
    hits = seen.join(F.broadcast(right) if small else right, (F.col("head") == F.col("_head")) & (F.col("seen") == F.col("passage")), "left")
    span = F.when(F.col("passage").isNotNull(), F.struct("pos", F.size("passage").alias("len")))
    found = hits.groupBy("id", "row").agg(
        F.max("n_words").alias("n_words"), F.sort_array(F.collect_set(span)).alias("spans"),
        F.sort_array(F.collect_set(F.when(F.col("passage").isNotNull(), F.col("item")))).alias("items"))
    return found.select(F.col("id").alias(id_col), "n_words", _covered(F.col("spans")).alias("n_hit"), "spans",
                        "items", (F.size("spans") > 0).alias("contaminated"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                  text_col: str = "text") -> DataFrame:
    """``docs`` without those that hold a benchmark passage.

    Each row is judged by its own text, whatever its id.
    """
    rows = numbered(docs, "rows-to-match")
    found = find_leaks(rows.select("row", F.col("doc")[text_col].alias("text")), benchmark, window, "row", "text")
    return rows.join(found.filter("contaminated").select("row"), "row", "left_anti").select("doc.*")


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold benchmark passages, how many words and which items."""
    found = find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.col("n_hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
