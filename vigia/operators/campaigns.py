"""Copy-paste campaigns: several accounts that post nearly the same text.

Posts are linked when at least half of the three-word runs found in either are found in both. The runs of a
post are put in order, the rarest in the whole history first. Two posts that share half of their runs then share one
among the first half of each, so only those runs lead to a comparison, and common phrases hardly ever do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.operators import classify as C
from vigia.operators.archive import real_author
from vigia.operators.reports import connected_components
from vigia.session import reliable_checkpoint

RUN_WORDS, MIN_WORDS = 3, 8
#: Texts with one run in common that are all compared with each other. A larger group is first dealt at random to parts
#: of this size, with a few of its texts in each of them; then what is still apart is compared with the whole group.
CROWD = 64
SHARED = 8
#: Texts of a large group in one part when what is still apart meets the whole group.
BLOCK = 4096


def _runs(words: Column) -> Column:
    """Hashes of the distinct three-word runs."""
    places = F.sequence(F.lit(1), F.size(words) - RUN_WORDS + 1)
    return F.array_distinct(F.transform(places, lambda i: F.xxhash64(F.slice(words, i, RUN_WORDS))))


def _marks(runs: Column, half: int) -> Column:
    """64 of 128 bits, each telling whether an odd number of the runs falls on it. Every run that only one of two texts
    has changes one bit, so the bits that differ are never more than those runs."""
    own = F.filter(runs, lambda r: r.bitwiseAND(F.lit(64)) == 64 * half)
    bit = lambda r: F.call_function("shiftleft", F.lit(1).cast("long"), r.bitwiseAND(F.lit(63)).cast("int"))
    return F.aggregate(own, F.lit(0).cast("long"), lambda marks, r: marks.bitwiseXOR(bit(r)))


def _leading_runs(texts: DataFrame) -> DataFrame:
    """``id`` and one ``run`` of the first half, rarest first, with the number of ``texts`` that have it. A run that no
    other text has leads nowhere. ``size`` counts the text's runs, ``rest`` those from this one on."""
    each = texts.select("id", F.explode("runs").alias("run"))
    counts = reliable_checkpoint(each.groupBy("run").agg(F.count(F.lit(1)).alias("texts")).filter("texts > 1"))
    ordered = each.join(counts, "run", "left").groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct(F.coalesce("texts", F.lit(1)).alias("texts"), "run"))).alias("ordered"))
    # Two sets of n runs or more with half in common share n/2 at least: one of them is among the first n - n/2 + 1.
    size = F.size("ordered")
    lead = F.slice("ordered", F.lit(1), size - F.ceil(size / 2).cast("int") + 1)
    runs = F.col("ordered.run")
    sized = ordered.select("id", size.alias("size"), _marks(runs, 0).alias("low"), _marks(runs, 1).alias("high"), lead.alias("lead"))
    rows = sized.select("id", "size", "low", "high", F.posexplode("lead").alias("place", "lead"))
    return rows.select("id", "size", "low", "high", (F.col("size") - F.col("place")).alias("rest"), "lead.*").filter("texts > 1")


def _side(rows: DataFrame, name: str) -> DataFrame:
    """One side of a join within parts, its columns named after ``name``."""
    own = [c for c in ("id", "size", "rest", "low", "high", "component") if c in rows.columns]
    return rows.select("run", "part", *[F.col(c).alias(f"{c}_{name}") for c in own])


def _promising(pairs: DataFrame) -> DataFrame:
    """The pairs ``a < b`` that may have half of their runs in common; no such pair is left out.

    At the first run that two texts share, all others they share are still to come.
    """
    sizes = F.col("size_a") + F.col("size_b")
    differ = sum(F.bit_count(F.col(f"{c}_a").bitwiseXOR(F.col(f"{c}_b"))) for c in ("low", "high"))
    likely = pairs.filter((F.least("rest_a", "rest_b") * 3 >= sizes) & (differ * 3 <= sizes))
    return likely.select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct()


def _linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) with half of their runs in common."""
    both = pairs.join(texts.select(F.col("id").alias("a"), F.col("runs").alias("ra")), "a").join(
        texts.select(F.col("id").alias("b"), F.col("runs").alias("rb")), "b")
    return both.filter(F.size(F.array_intersect("ra", "rb")) * 3 >= F.size("ra") + F.size("rb")).select("a", "b")


def _first_links(dealt: DataFrame) -> DataFrame:
    """Promising pairs among the texts of each part of a group. A few texts of a large group, chosen by a hash, are in all
    its parts, so that the copies of one text soon hang together."""
    chosen = F.pmod(F.xxhash64("run", "id", F.lit(1)), F.col("texts")) < SHARED
    elsewhere = dealt.filter((F.col("parts") > 1) & chosen).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    elsewhere = elsewhere.filter("other != part").withColumn("part", F.col("other")).drop("other")
    held = dealt.unionByName(elsewhere)
    return _promising(_side(held, "a").join(_side(held, "b"), ["run", "part"]).filter("id_a < id_b"))


def _missing_links(dealt: DataFrame, groups: DataFrame) -> DataFrame:
    """Promising pairs of texts of a large group that ``groups`` (``id``, ``component``) does not connect yet.

    Of two such texts one at least lies outside the component that most of the large group belongs to. So only those
    outside meet the whole group, part by part.
    """
    blocks = F.ceil(F.col("texts") / BLOCK)
    crowded = reliable_checkpoint(dealt.filter("parts > 1").join(groups, "id", "left").withColumns({
        "component": F.coalesce("component", "id"), "parts": blocks, "part": F.pmod(F.xxhash64("id"), blocks)}))
    sizes = crowded.groupBy("run", "component").agg(F.count(F.lit(1)).alias("members"))
    main = reliable_checkpoint(sizes.groupBy("run").agg(F.max_by("component", F.struct("members", "component")).alias("main")))
    outside = crowded.join(main, "run").filter("component != main").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    return _promising(_side(outside, "a").join(_side(crowded, "b"), ["run", "part"]).filter("component_a != component_b"))


def similar_groups(texts: DataFrame) -> DataFrame:
    """Texts (``id``, ``runs``) connected by links, directly or through others, as ``id`` and ``component``.

    Two texts are linked when they have half of their runs in common. The groups are exact, though not all pairs are
    compared: in a group of over :data:`CROWD` texts with one run, texts that are connected already need no comparison.
    A text without links may be missing. Only promising pairs meet with all their runs.
    """
    rows = _leading_runs(texts).withColumn("parts", F.ceil(F.col("texts") / CROWD))
    dealt = reliable_checkpoint(rows.withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts"))))
    links = reliable_checkpoint(_linked(_first_links(dealt), texts))
    groups = connected_components(links, "a", "b")
    if dealt.filter("parts > 1").isEmpty():
        return groups
    missing = reliable_checkpoint(_linked(_missing_links(dealt, groups), texts))
    return groups if missing.isEmpty() else connected_components(links.union(missing), "a", "b")


def copy_campaigns(history: DataFrame, min_authors: int = 3) -> DataFrame:
    """The posts of each group of nearly equal texts by at least ``min_authors`` authors.

    ``campaign`` is the smallest post id of the group; ``posts`` and ``authors`` are its size. Texts are compared in their
    cleaned form; those under eight words are left out.
    """
    cleaned = C.clean_posts(history.filter(F.col("text").isNotNull()).select("post_id", "author", "processed_at", "text"))
    words = F.split("cleaned", " ")
    long_enough = cleaned.select("post_id", "author", "processed_at", F.explode(F.array(words)).alias("words")).filter(F.size("words") >= MIN_WORDS)
    # Posts with the same runs are one text, so that no number of plain copies is ever compared.
    posts = reliable_checkpoint(long_enough.select("post_id", "author", "processed_at", F.sort_array(_runs(F.col("words"))).alias("runs")).withColumn(
        "digest", F.unhex(F.sha2(F.array_join("runs", " "), 256))))
    texts = reliable_checkpoint(posts.groupBy("digest").agg(F.first("runs").alias("runs")).withColumn("id", F.monotonically_increasing_id()))
    groups = texts.select("digest", "id").join(similar_groups(texts.select("id", "runs")), "id", "left").select(
        "digest", F.coalesce("component", "id").alias("group"))
    named = posts.select("digest", "post_id", "author", "processed_at").join(groups, "digest").drop("digest")
    sizes = reliable_checkpoint(named.groupBy("group").agg(
        F.min("post_id").alias("campaign"), F.count(F.lit(1)).alias("posts"),
        F.count_distinct(real_author()).alias("authors")).filter(F.col("authors") >= min_authors))
    return named.join(sizes, "group").select("campaign", "post_id", "author", "processed_at", "posts", "authors")
