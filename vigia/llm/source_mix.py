"""Mix sources to target weights by pivotal rounding.

A source's target divided by its size says how often each of its documents is taken on average, say 1.3
times. Everyone gets the whole part; who gets one more copy is decided in pairs. Two documents put their
fractional copies together, measured in words, and at random one of them takes as much as it can hold. That
settles one of the two, the other goes on with the rest. So the words of a source never change until its
last document is rounded. Pairs are formed in small groups. What each group leaves open, one document and
a few of every size, meets that of other groups on the next level of a reduction tree.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.llm.shared import stored
from vigia.operators.sequence import with_position
from vigia.sources.tables import read_table

#: Documents in a group, on average.
GROUP = 512
#: One document in so many, by size, stays open for the next level, where so many groups meet. These documents even out
#: what the last one of the source leaves over.
FAN = 16
#: Repeated rows written out in one step.
_BLOCK = 10_000
_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[int], limit: int) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``total``).

    The sources in order of their names, a missing name last, take the weights in turn and share the sum of
    all sizes by them. No target exceeds ``limit`` times its source; what is cut off is shared among the others.
    """
    placed = with_position(sizes, [F.col("source").asc_nulls_last()])
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("_pos") - 1, F.lit(len(weights))) + 1).cast("int"))
    rows = placed.withColumns({"weight": weight, "most": F.col("total") * limit})
    level = 0.0  # words per unit of weight: rises until the sources below their limit take up all the rest
    while True:
        full = F.col("most") <= F.lit(level) * F.col("weight")
        words, held, open_weight = rows.agg(F.sum("total"), F.sum(F.when(full, F.col("most")).otherwise(0)),
                                            F.sum(F.when(full, 0).otherwise(F.col("weight")))).first()
        if not open_weight or (words - held) / open_weight <= level:
            break
        level = (words - held) / open_weight
    target = F.least(F.col("most").cast("double"), F.lit(level) * F.col("weight"))
    return rows.withColumn("target", target).drop("_pos", "weight", "most")


def _pair(state: Column, other: Column) -> Column:
    """Settle one of two open documents; the other one stays open with what is left of their words."""
    one = state["open"]
    words = one["mass"] + other["mass"]
    gain_one = F.least(one["size"].cast("double"), words) - one["mass"]
    gain_other = F.least(other["size"].cast("double"), words) - other["mass"]
    # These odds keep the average of both documents where it was.
    one_takes = other["draw"] * (gain_one + gain_other) < gain_other
    taker, giver = F.when(one_takes, one).otherwise(other), F.when(one_takes, other).otherwise(one)
    full = words >= taker["size"]
    settled, left = F.when(full, taker).otherwise(giver), F.when(full, giver).otherwise(taker)
    rest = words - F.when(full, taker["size"]).otherwise(0)
    return F.struct(left.withField("mass", rest).alias("open"),
                    F.array_append(state["settled"], F.struct(settled.alias("doc"), full.cast("int").alias("extra"))).alias("settled"))


def _balance(state: Column, item: Column) -> Column:
    """Change a document's extra copy if that brings the words taken nearer to the target."""
    size, owed = item["doc"]["size"], state["owed"]
    add, drop = (item["extra"] == 0) & (owed * 2 > size), (item["extra"] == 1) & (owed * -2 > size)
    step = F.when(add, 1).when(drop, -1).otherwise(0)
    return F.struct((owed - step * size).alias("owed"), F.array_append(
        state["settled"], F.struct(item["doc"].alias("doc"), (item["extra"] + step).alias("extra"))).alias("settled"))


def _round_groups(docs: DataFrame) -> DataFrame:
    """Pair off the documents (``doc``) of each group: some are ``settled``, a few still ``open``.

    The only group of a source also settles its last document. The copy or part of a copy by which that misses
    the target is made up for by smaller documents.
    """
    members = F.sort_array(F.collect_list("doc"), asc=False)
    groups = docs.groupBy("source", "group", "groups").agg(members.alias("members"))
    none = F.array().cast(f"array<struct<doc:{docs.schema['doc'].dataType.simpleString()},extra:int>>")
    first = F.struct(F.col("members")[0].alias("open"), none.alias("settled"))
    last = F.col("groups") == 1
    spared = F.when(last, F.slice("members", 1, 0)).otherwise(F.filter("members", lambda _, i: i % FAN == FAN - 1))
    paired = groups.withColumn("state", F.aggregate(
        F.filter("members", lambda _, i: (i > 0) & (last | (i % FAN != FAN - 1))), first, _pair))
    left, settled = F.col("state.open"), F.col("state.settled")
    extra = (left["mass"] * 2 >= left["size"]).cast("int")
    every = F.sort_array(F.array_append(settled, F.struct(left.alias("doc"), extra.alias("extra"))), asc=False)
    start = F.struct((left["mass"] - extra * left["size"]).alias("owed"), none.alias("settled"))
    balanced = F.aggregate(every, start, _balance)["settled"]
    return paired.select("source", "group", "groups", F.when(last, balanced).otherwise(settled).alias("settled"),
                         F.when(~last, F.array_append(spared, left)).alias("open"))


def mix_sources(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), limit: int = 3, seed: int = 7,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often a mix takes each document.

    Returns one row per row of ``docs``: the id, ``source``, ``size`` in words, ``source_size``, ``target`` (the words
    that the source should give, see :func:`source_targets`) and ``copies``, from 0 to ``limit``. The copies of a source add
    up to its target, but for part of a small document. The same rows, ``seed`` and settings give the same
    copies, in any order of the rows. Null and empty texts have size 0 and 0 copies; a null source is a source
    of its own. Repeated rows are documents of their own; null ids need nothing special.
    """
    size = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(_WORD)).cast("long")
    # Equal rows are counted, so that one with very many copies stays one document until the end.
    same = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size")).groupBy(
        "id", "source", "size").agg(F.count(F.lit(1)).alias("rows")), "sizes-to-mix")
    sizes = stored(same.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("total"),
                                              F.count(F.lit(1)).alias("docs")), "source-sizes")
    targets = stored(source_targets(sizes, weights, limit), "source-targets")
    named = same.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    share = F.when(F.col("size") > 0, F.col("target") / F.col("total")).otherwise(0.0)
    named = named.withColumn("share", share).withColumn("copies", F.floor("share")).withColumn(
        "owed", (F.col("share") - F.col("copies")) * F.col("rows")).withColumn("more", F.floor("owed"))
    mass = (F.col("owed") - F.col("more")) * F.col("size")
    draw = F.pmod(F.xxhash64(F.lit(seed), "id", "size"), F.lit(1 << 32)) / float(1 << 32)
    doc = F.struct("size", draw.alias("draw"), "id", mass.alias("mass"), "rows", "copies", "more", "total", "target")
    groups = F.ceil(F.col("docs") / GROUP)
    level = named.select("source", doc.alias("doc"), F.pmod(F.xxhash64("id", "size", F.lit(seed + 1)), groups).alias("group"),
                         groups.alias("groups"))

    done = level.filter("doc.mass = 0").select("source", "doc", F.lit(0).alias("extra"))
    level = level.filter("doc.mass > 0")
    most = math.ceil((sizes.agg(F.max("docs")).first()[0] or 0) / GROUP)
    while most:
        rounded = stored(_round_groups(level), "rounded-groups")
        done = done.union(rounded.select("source", F.inline("settled")))
        level = rounded.select("source", F.explode("open").alias("doc"), F.floor(F.col("group") / FAN).alias("group"),
                               F.ceil(F.col("groups") / FAN).alias("groups"))
        most = math.ceil(most / FAN) if most > 1 else 0

    blocks = done.select("source", "doc.*", "extra").withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.floor((F.col("rows") - 1) / _BLOCK))))
    first = F.col("block") * _BLOCK
    each = blocks.select("*", F.explode(F.sequence(first, F.least(first + _BLOCK, F.col("rows")) - 1)).alias("nth"))
    copies = F.col("copies") + (F.col("nth") < F.col("more") + F.col("extra")).cast("long")
    return each.select(F.col("id").alias(id_col), F.col("source").alias(source_col), "size", F.col("total").alias("source_size"),
                       "target", copies.alias("copies"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document go into a mix of all sources."""
    mixed = mix_sources(read_table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
