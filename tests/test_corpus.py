"""Corpus preparation and platform ingestion: boundary cases, a corpus worked by hand, and
properties that hold for every corpus."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from vigia.operators import corpus as K
from vigia.operators import ingest as I
from vigia.sources.tables import read_table


def test_prepare_text_lengths(spark):
    texts = ["a" * 11, "b" * 12, ("palabra " * 75)[:600], "x " * 300 + "y", "z" * 700]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "row_index int, text string")
    got = {r["row_index"]: r["text"] for r in K.prepare_text(df).collect()}
    assert 0 not in got and got[1] == "b" * 12
    assert got[2] == ("palabra " * 75)[:600].strip()
    assert got[3].endswith("…") and len(got[3]) <= 598 and not got[3][:-1].endswith(" ")
    assert got[4] == "z" * 597 + "…"


def test_spanish_markers(spark):
    df = spark.createDataFrame([("que la casa",), ("the house and you",), ("niño pequeño",),
                                ("niño",)], "text string")
    got = [(r["text"], r["es_markers"]) for r in K.filter_spanish(df).collect()]
    assert got == [("que la casa", 2)]


def test_corpus_record_ids(spark):
    df = spark.createDataFrame([("org/ds", "hola", "twitter", None, 4)],
                               "dataset string, text string, source string, label string, row_index bigint")
    r = K.corpus_records(df.withColumn("text_hash", K.text_hash(df["text"]))).first()
    assert r["author"] == "user_553515"
    assert r["id"] == "ds_" + hashlib.md5(b"hola").hexdigest()[:12] and r["label"] == ""


def test_html_to_text(spark):
    df = spark.createDataFrame([("<p>a&amp;lt;b</p>",), (None,), ("x<br/>y&nbsp;z &middot; &copy;",),
                                ("<script>var a</script>hola",)], "content string")
    got = [r["text"] for r in I.html_to_text(df).collect()]
    assert sorted(got) == sorted(["a&lt;b", "", "x y z · ©", "var a hola"])


def test_chat_lines(spark):
    # Chat-server lines made up for the test.
    lines = [":ana!ana@h.tmi.tv PRIVMSG #canal : hola a todos \r", "PING :tmi", ":b!b@h PRIVMSG #c :x",
             "@badge-info=;x :c!c@h PRIVMSG #c :tagged", ":bob!bob@h.x JOIN #canal"]
    df = spark.createDataFrame([(l,) for l in lines], "line string").selectExpr(
        "current_timestamp() as received_at", "line")
    got = [(r["author"], r["channel"], r["text"]) for r in I.chat_to_posts(df).collect()]
    assert got == [("ana", "canal", "hola a todos")]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_corpus_holds_each_text_once_and_keeps_caps(spark, request, folder):
    root = request.getfixturevalue(folder)
    manifest, seeds, pages = (read_table(spark, root, t) for t in ("dataset_manifest", "seed_texts", "reddit_pages"))
    built = K.build_corpus(manifest, seeds, pages).select("origin", "text").toPandas()
    assert len(built) and not built.text.str.lower().duplicated().any()
    assert built.text.str.len().between(12, 600).all()
    kept = built.groupby("origin").size()
    for entry in manifest.collect():
        if entry.max_rows:
            assert kept.get(entry.dataset, 0) <= entry.max_rows
    # Without caps and comments, nothing that qualifies is lost.
    free = manifest.withColumn("max_rows", F.lit(0).cast("long"))
    usable = K.filter_spanish(K.prepare_text(K.read_manifest_datasets(free, seeds)))
    assert K.build_corpus(free, seeds, None).count() == usable.select(F.lower("text")).distinct().count()


def test_corpus_by_hand(spark):
    manifest = spark.createDataFrame(
        [("a", "c", "s", "text", "twitter", None, 2), ("b", "c", "s", "tweet", "news", None, 0),
         ("c", "c", "s", "content", "news", None, 0)],
        "dataset string, config string, split string, text_column string, source_tag string, label_column string, max_rows bigint")
    house, dogs, sea = "que la casa es grande y bonita", "que los perros son los mejores amigos", "que la playa es de todos los vecinos"
    seeds = spark.createDataFrame(
        [("a", "s", 3, sea, None, None), ("a", "s", 0, "the house and the dog are big", None, None),
         ("a", "s", 1, f" {house} ", None, None), ("a", "s", 2, house.upper(), None, None), ("a", "s", 4, dogs, None, None),
         ("b", "s", 0, "que la lluvia no es de nadie", None, None), ("c", "s", 0, None, dogs, None), ("c", "s", 1, None, sea, None)],
        "dataset string, split string, row_index bigint, text string, content string, label string")
    got = {(r["origin"], r["text"]) for r in K.build_corpus(manifest, seeds, None).collect()}
    assert got == {("a", house), ("a", sea), ("c", dogs)}


def test_cap_does_not_block_later_copies(spark):
    manifest = spark.createDataFrame(
        [("d1", "c", "s", "text", "twitter", None, 1), ("d2", "c", "s", "text", "news", None, 0)],
        "dataset string, config string, split string, text_column string, source_tag string, "
        "label_column string, max_rows bigint")
    text_a, text_b = "que la casa es grande y bonita", "que los perros son los mejores amigos"
    seeds = spark.createDataFrame(
        [("d1", "s", 0, text_a, None, None), ("d1", "s", 1, text_b, None, None),
         ("d2", "s", 0, text_b, None, None)],
        "dataset string, split string, row_index bigint, text string, content string, label string")
    got = sorted((r["origin"], r["text"]) for r in K.build_corpus(manifest, seeds, None).collect())
    assert got == [("d1", text_a), ("d2", text_b)]


def test_mastodon_and_reddit_emit_each_id_once(spark, odd):
    statuses = read_table(spark, odd, "mastodon_statuses")
    posts = I.mastodon_to_posts(statuses)
    assert posts.count() == posts.select("post_id").distinct().count()
    pages = read_table(spark, odd, "reddit_pages")
    rposts = I.reddit_to_posts(pages).collect()
    ids = [r["post_id"] for r in rposts]
    assert len(ids) == len(set(ids))
    assert all(len(r["text"].strip()) >= 10 for r in rposts)


def test_labelled_tsv_file_round_trip(spark, odd, scratch_dir):
    # A TSV line holds no tab, newline or carriage return inside a field.
    tweets = read_table(spark, odd, "labelled_tweets").filter(
        "text IS NULL OR NOT (text RLIKE '[\\t\\n\\r]')")
    path = f"{scratch_dir}/tweets.tsv"
    (tweets.select("tweet_id", "text", "hs", "tr", "ag").coalesce(1).write.option("sep", "\t")
     .option("header", "true").option("quote", "\u0000").option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))
    from vigia.sources.files import read_labelled_tsv

    back = I.labelled_tweets_to_corpus(read_labelled_tsv(spark, path))
    direct = I.labelled_tweets_to_corpus(tweets)
    got = sorted(((r["id"], r["is_hate_speech"], r["is_aggressive"]) for r in back.collect()), key=str)
    exp = sorted(((r["id"], r["is_hate_speech"], r["is_aggressive"]) for r in direct.collect()), key=str)
    assert got == exp


def test_corpus_job_writes_jsonl(spark, odd, scratch_dir):
    from vigia.plans import corpus as plans

    summary = {r["origin"]: r["kept"] for r in plans.corpus_job(spark, odd, f"{scratch_dir}/corpus").collect()}
    built = plans.corpus_build(spark, odd).count()
    assert summary[None] == built
    assert sum(v for k, v in summary.items() if k is not None) == built


def test_replay_by_hand(spark):
    import hashlib

    from vigia.operators.corpus import corpus_replay

    made = spark.createDataFrame([("a1", "hola", "reddit", "ana", "d", "1", "peru")],
                                 "id string, text string, source string, author string, origin string, label string, subreddit string")
    got = sorted(tuple(r) for r in corpus_replay(made, 2).select(
        "replay_round", "topic", "post_id", "original_id", "text", "lang", "gold_label").collect())
    assert got == [(n, "raw-comments", hashlib.md5(f"a1\x01{n}".encode()).hexdigest(), "a1", "hola", "es", "1") for n in (1, 2)]
