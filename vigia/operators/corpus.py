"""Corpus preparation: manifest datasets and bulk comments to one deduplicated Spanish corpus.

Rows are ordered by (manifest entry, row index) or by (page time, page id, position). "First row
wins" deduplication is a ``min_by`` aggregation on the text hash, which combines map-side, so a text
repeated millions of times is reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from vigia.functions.text import SPACE
from vigia.lexicon import ENGLISH_MARKERS, SPANISH_MARKERS
from vigia.operators.common import join_checked
from vigia.operators.monitor import route_column
from vigia.operators.sequence import with_position
from vigia.session import reliable_checkpoint

# Subreddits assigned round-robin (by source row index) to manifest rows tagged as Reddit.
REDDIT_SUBREDDITS = ("peru", "PeruPolitica", "LatinAmerica")
TEXT_COLUMNS = ("text", "content")
ENTRY_ORDER = ("entry_order", "row_index")


def collapse_space(text: Column) -> Column:
    """Runs of Unicode white space become one space; both ends trimmed; null as ''."""
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), rf"[{SPACE}]+", " "))


def text_hash(text: Column) -> Column:
    """Lower-case hex md5 of the UTF-8 bytes of lower(text)."""
    return F.md5(F.lower(text))


def manifest_entries(manifest: DataFrame) -> DataFrame:
    """Manifest rows numbered in listed order (``entry_order`` from 0).

    The manifest is a short configuration list, so numbering it with one ordered window is cheap.
    """
    try:
        listed = manifest.select("*", F.col("_metadata.file_path").alias("_f"),
                                 F.col("_metadata.row_index").alias("_r"))
    except AnalysisException:
        # Not read from files: the frame's own order is the listed order.
        listed = manifest.select("*", F.lit("").alias("_f"),
                                 F.monotonically_increasing_id().alias("_r"))
    order = Window.orderBy("_f", "_r")
    return listed.withColumn("entry_order", (F.row_number().over(order) - 1).cast("long")).drop("_f", "_r")


def read_manifest_datasets(manifest: DataFrame, seed_texts: DataFrame) -> DataFrame:
    """Every listed dataset's text column with its source tag and optional label.

    Entries naming a column other than ``text``/``content``, or without rows, contribute nothing.
    """
    entries = manifest_entries(manifest).filter(F.col("text_column").isin(*TEXT_COLUMNS)).select(
        "entry_order", "dataset", "split", "text_column", F.col("source_tag").alias("source"),
        "label_column")
    joined = join_checked(seed_texts, entries, on=["dataset", "split"])
    text = F.when(F.col("text_column") == "text", F.col("text")).otherwise(F.col("content"))
    label = F.when(F.col("label_column") == "label", F.col("label")).otherwise(F.lit(None).cast("string"))
    return joined.select("entry_order", "dataset", "split", "row_index", text.alias("text"), "source",
                         label.alias("label"))


def prepare_text(df: DataFrame, min_len: int = 12, max_len: int = 600) -> DataFrame:
    """Collapse white space, drop texts under ``min_len`` code points and cut longer than
    ``max_len`` ones to their first ``max_len - 3`` code points, back to the last space, plus '…'."""
    cleaned = collapse_space(F.col("text"))
    staged = df.withColumn("text", cleaned).filter(F.length("text") >= min_len)
    head = F.substring(F.col("text"), 1, max_len - 3)
    cut = F.concat(F.regexp_replace(head, " [^ ]*$", ""), F.lit("…"))
    return staged.withColumn("text", F.when(F.length("text") > max_len, cut).otherwise(F.col("text")))


def marker_count(padded: Column, markers: Sequence[str]) -> Column:
    """How many of the distinct ``markers`` occur in ``padded`` as substrings."""
    listed = F.array_distinct(F.array(*[F.lit(m) for m in markers]))
    return F.size(F.filter(listed, lambda m: F.instr(padded, m) > 0)).cast("long")


def filter_spanish(df: DataFrame, spanish: Sequence[str] = SPANISH_MARKERS,
                   english: Sequence[str] = ENGLISH_MARKERS, keep_counts: bool = True) -> DataFrame:
    """Keep texts with at least two distinct Spanish markers and no more English than Spanish ones."""
    staged = df.withColumn("_padded", F.concat(F.lit(" "), F.lower(F.col("text")), F.lit(" ")))
    padded = F.col("_padded")
    counted = staged.withColumn("es_markers", marker_count(padded, spanish)).withColumn(
        "en_markers", marker_count(padded, english)).drop("_padded")
    kept = counted.filter((F.col("es_markers") >= 2) & (F.col("es_markers") >= F.col("en_markers")))
    return kept if keep_counts else kept.drop("es_markers", "en_markers")


def first_per_key(df: DataFrame, key: Column, order: Sequence[str], key_name: str) -> DataFrame:
    """The first row per key under ``order`` (a map-side combining ``min_by``)."""
    cols = df.columns
    best = F.min_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(key.alias(key_name)).agg(best.alias("_r")).select(
        *[F.col("_r")[c].alias(c) for c in cols], key_name)


def dedup_texts(df: DataFrame) -> DataFrame:
    """One row per lower-cased text (md5 of lower(text)); the smallest (entry, row index) wins."""
    base = df.drop("es_markers", "en_markers")
    return first_per_key(base, text_hash(F.col("text")), ENTRY_ORDER, "text_hash")


def cap_per_source(df: DataFrame, caps: DataFrame) -> DataFrame:
    """Keep at most ``max_rows`` new texts per manifest entry (0 = all), in manifest order.

    A row is kept when its hash was not kept before; rows past an entry's cap are not kept and do
    not block the same text later. Runs of uncapped entries are deduplicated together in one step;
    each capped entry is one step of an anti-join against the hashes kept so far.
    """
    rows = df.drop("es_markers", "en_markers").withColumn("text_hash", text_hash(F.col("text")))
    cap_rows = caps.select("entry_order", "max_rows").collect()  # the manifest: a short list
    cap_of = {int(r["entry_order"]): int(r["max_rows"] or 0) for r in cap_rows}
    if all(v == 0 for v in cap_of.values()):
        return dedup_texts(df)
    rows = reliable_checkpoint(df.drop("es_markers", "en_markers").withColumn("text_hash", text_hash(F.col("text"))))
    steps: list[tuple[list[int], int]] = []
    for entry in sorted(cap_of):
        cap = cap_of[entry]
        if cap == 0 and steps and steps[-1][1] == 0:
            steps[-1][0].append(entry)
        else:
            steps.append(([entry], cap))
    kept: DataFrame | None = None
    for entries, cap in steps:
        part = rows.filter(F.col("entry_order").isin(entries))
        if kept is not None:
            part = part.join(kept.select("text_hash"), "text_hash", "left_anti")
        firsts = first_per_key(part.drop("text_hash"), text_hash(F.col("text")), ENTRY_ORDER,
                               "text_hash")
        if cap > 0:
            firsts = with_position(firsts, [F.col("row_index").asc()]).filter(F.col("_pos") <= cap).drop("_pos")
        firsts = reliable_checkpoint(firsts)
        kept = firsts if kept is None else kept.unionByName(firsts)
    assert kept is not None
    return kept


def corpus_records(df: DataFrame) -> DataFrame:
    """Corpus records from deduplicated manifest rows: hash-derived id and stand-in author."""
    h = F.col("text_hash")
    short = F.substring_index(F.col("dataset"), "/", -1)
    author_num = F.pmod(F.conv(F.substring(h, 1, 6), 16, 10).cast("long"), F.lit(900000)) + 1000
    subs = F.array(*[F.lit(s) for s in REDDIT_SUBREDDITS])
    subreddit = F.when(F.col("source") == "reddit",
                       F.element_at(subs, (F.pmod(F.col("row_index"), F.lit(3)) + 1).cast("int")))
    return df.select(
        F.concat(short, F.lit("_"), F.substring(h, 1, 12)).alias("id"),
        "text", "source",
        F.concat(F.lit("user_"), author_num.cast("string")).alias("author"),
        F.col("dataset").alias("origin"),
        F.coalesce(F.col("label").cast("string"), F.lit("")).alias("label"),
        subreddit.cast("string").alias("subreddit"),
    )


def reddit_comments(pages: DataFrame) -> DataFrame:
    """Comments of fetched pages with their page time, page id and position (fetch order)."""
    return pages.select("fetch_id", "fetched_at", F.posexplode("data").alias("pos", "c")).select(
        "fetch_id", "fetched_at", "pos", "c.*")


def reddit_bulk_corpus(pages: DataFrame, spanish: Sequence[str] = SPANISH_MARKERS,
                       english: Sequence[str] = ENGLISH_MARKERS, min_len: int = 15) -> DataFrame:
    """Spanish corpus records from bulk comment pages; the first comment per lower-cased text wins."""
    comments = reddit_comments(pages).withColumn("text", collapse_space(F.col("body")))
    ok = comments.filter((F.length("text") >= min_len) & (F.col("text") != "[deleted]"))
    spanish_only = filter_spanish(ok, spanish, english, keep_counts=False)
    firsts = first_per_key(spanish_only.select("fetched_at", "fetch_id", "pos", "id", "text",
                                               "author", "subreddit"),
                           text_hash(F.col("text")), ("fetched_at", "fetch_id", "pos"), "text_hash")
    has_id = F.col("id").isNotNull() & (F.col("id") != "")
    rid = F.concat(F.lit("reddit_"), F.when(has_id, F.col("id")).otherwise(
        F.substring(F.col("text_hash"), 1, 10)))
    return firsts.select(
        rid.alias("id"), "text", F.lit("reddit").alias("source"),
        F.coalesce(F.col("author"), F.lit("unknown")).alias("author"),
        F.lit("reddit/pullpush").alias("origin"), F.lit("").alias("label"), "subreddit", "text_hash")


def reddit_bulk_corpus_lax(pages: DataFrame) -> DataFrame:
    """Every non-deleted comment with its score: no trimming, language filter or deduplication."""
    comments = reddit_comments(pages)
    body = F.col("body")
    kept = comments.filter(body.isNotNull() & (body != "") & (body != "[deleted]"))
    return kept.select("id", body.alias("text"), F.lit("reddit").alias("source"),
                       F.coalesce(F.col("author"), F.lit("")).alias("author"), "subreddit", "score")


CORPUS_COLUMNS = ("id", "text", "source", "author", "origin", "label", "subreddit")


def build_corpus(manifest: DataFrame, seed_texts: DataFrame, pages: DataFrame | None) -> DataFrame:
    """The deduplicated Spanish corpus: capped manifest datasets in order, then bulk comments whose
    text was not already kept."""
    rows = filter_spanish(prepare_text(read_manifest_datasets(manifest, seed_texts)))
    caps = manifest_entries(manifest).select("entry_order", "max_rows")
    kept = cap_per_source(rows, caps)
    manifest_part = corpus_records(kept).select(*CORPUS_COLUMNS)
    if pages is None:
        return manifest_part
    comments = reddit_bulk_corpus(pages).join(kept.select("text_hash"), "text_hash", "left_anti")
    return manifest_part.unionByName(comments.select(*CORPUS_COLUMNS))


def corpus_summary(corpus: DataFrame) -> DataFrame:
    """Kept records per origin plus a total row with origin null."""
    return corpus.rollup("origin").agg(F.count(F.lit(1)).alias("kept"))


def corpus_replay(corpus: DataFrame, rounds: int = 1) -> DataFrame:
    """Raw posts replaying the corpus: one message per record and round, with an id derived from
    (record id, round) so that a repeated record survives deduplication as a new post."""
    r = F.explode(F.sequence(F.lit(1), F.lit(rounds))).alias("replay_round")
    rows = corpus.select("*", r)
    pid = F.md5(F.concat_ws("\u0001", F.coalesce(F.col("id"), F.lit("")),
                            F.col("replay_round").cast("string")))
    return rows.select(
        route_column(F.col("source")).alias("topic"), pid.alias("post_id"),
        F.col("replay_round").cast("long").alias("replay_round"),
        F.col("id").alias("original_id"), "text", "source", "origin", "author",
        F.lit("es").alias("lang"), F.col("label").alias("gold_label"), "subreddit")
