"""Attacks as they unfold: who is attacked, which surges belong together and which words are suddenly in use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigia.functions import text as X
from vigia.lexicon import DEFAULT, STOP_WORDS, Lexicon
from vigia.operators import classify as C
from vigia.operators import monitor as M
from vigia.operators.archive import real_author
from vigia.operators.common import explode_present, join_checked
from vigia.session import reliable_checkpoint


def attacked_accounts(posts: DataFrame, lexicon: Lexicon = DEFAULT) -> DataFrame:
    """Accounts that hateful posts mention, with their attackers in all and on the worst day.

    ``posts`` are deduplicated. A post counts once for each account it mentions. Posts are counted by account, author and
    day first, so that an account everybody writes to is no burden to one task.
    """
    flagged = C.match_terms(posts.select("text", "author", "broker_ts"), lexicon.hate_terms)
    named = explode_present(flagged, X.mentions(F.col("text")), "account", (F.size("matched") > 0).alias("attack"),
                            real_author().alias("author"), "broker_ts")
    when = F.when(F.col("attack"), F.col("broker_ts"))
    per_author = reliable_checkpoint(named.groupBy("account", "author", F.to_date("broker_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("posts"), F.count_if("attack").alias("attacks"), F.min(when).alias("first"), F.max(when).alias("last")))
    # An author is an attacker by one attack at least.
    attacker = F.when(F.col("attacks") > 0, F.col("author"))
    days = per_author.groupBy("account", "day").agg(F.count(attacker).alias("attackers"))
    peaks = days.groupBy("account").agg(F.max("attackers").alias("peak_attackers"))
    authors = per_author.groupBy("account", "author").agg(
        *[F.sum(c).alias(c) for c in ("posts", "attacks")], F.min("first").alias("first"), F.max("last").alias("last"))
    accounts = authors.groupBy("account").agg(
        F.sum("posts").alias("posts"), F.sum("attacks").alias("attacks"), F.count(attacker).alias("attackers"),
        F.min("first").alias("first_attack"), F.max("last").alias("last_attack")).filter("attacks > 0")
    return accounts.join(peaks, "account").select(
        "account", "posts", "attacks", "attackers", "peak_attackers", "first_attack", "last_attack")


def _incidents(alerts: DataFrame, size_s: int, gap_s: int) -> DataFrame:
    """Series of alerts at most ``gap_s`` apart. There is one alert per window at most, so their number depends on the
    length of time alone and one task can order them."""
    # Windows end on whole seconds: one millisecond more than the gap joins those exactly that far apart.
    series = F.session_window("detected_at", f"{gap_s * 1000 + 1} milliseconds")
    return alerts.groupBy(series).agg(
        (F.min("detected_at") - F.expr(f"interval {size_s} seconds")).alias("incident_start"), F.max("detected_at").alias("incident_end"),
        F.count(F.lit(1)).alias("alerts"), F.max("total_toxic").alias("peak_toxic")).drop("session_window")


def incident_report(posts: DataFrame, size_s: int = 30, threshold: int = 5, gap_s: int = 300, lexicon: Lexicon = DEFAULT) -> DataFrame:
    """Burst alerts that follow each other within ``gap_s`` seconds as one incident, with its main author and topic.

    Toxic posts between the alerts of an incident belong to it too. They are counted by window before they meet the
    incidents, since an incident consists of whole windows.
    """
    window = F.window("broker_ts", f"{size_s} seconds")["start"]
    scored = C.with_scores(posts.select("text", "author", "broker_ts"), lexicon)
    toxic = C.bound(scored, F.col("is_hate_speech") | F.col("is_terruco"), "toxic").filter("toxic")
    toxic = reliable_checkpoint(C.classify_topics(toxic, lexicon).select(
        "broker_ts", window.alias("window"), real_author().alias("author"), "topics", "is_hate_speech", "is_terruco"))
    incidents = reliable_checkpoint(_incidents(M.burst_alerts(toxic, size_s, threshold, "broker_ts"), size_s, gap_s))
    step = F.expr(f"interval {size_s} seconds")
    windows = reliable_checkpoint(incidents.select(
        "incident_start", F.explode(F.sequence("incident_start", F.col("incident_end") - step, step)).alias("window")))

    def counted(rows: DataFrame, key: str) -> DataFrame:
        per_window = rows.groupBy("window", key).agg(F.count(F.lit(1)).alias("n"))
        return join_checked(per_window, windows, "window").groupBy("incident_start", key).agg(F.sum("n").alias("n"))

    known = F.col("author").isNotNull()
    authors = counted(toxic, "author").groupBy("incident_start").agg(
        F.sum("n").alias("toxic_posts"), F.count("author").alias("authors"),
        F.min_by("author", F.when(known, F.struct(-F.col("n"), F.col("author")))).alias("top_author"),
        F.coalesce(F.max(F.when(known, F.col("n"))), F.lit(0)).alias("top_author_posts"))
    place = F.array_position(F.array(*map(F.lit, lexicon.topic_labels)), F.col("topic"))
    topics = counted(toxic.select("window", F.explode("topics").alias("topic")), "topic").groupBy("incident_start").agg(
        F.min_by("topic", F.struct(-F.col("n"), place)).alias("topic"))
    return incidents.join(authors, "incident_start").join(topics, "incident_start").select(
        "incident_start", "incident_end", "alerts", "peak_toxic", "toxic_posts", "authors", "top_author", "top_author_posts", "topic")


def _terms(words: Column) -> Column:
    """The distinct words and pairs of neighbouring words, without short words and stop words."""
    stops = [X.normalize_term(w) for w in STOP_WORDS]
    # What is left out becomes null, and so does a pair with it.
    usual = F.transform(words, lambda w: F.when((F.length(w) > 3) & ~w.isin(stops), w))
    pairs = F.zip_with(usual, F.slice(usual, F.lit(2), F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_distinct(F.array_compact(F.concat(usual, pairs)))


def emerging_terms(history: DataFrame, least: int = 6, growth: int = 2, days: int = 7, lexicon: Lexicon = DEFAULT) -> DataFrame:
    """Words and pairs of words whose share of a day's posts is over ``growth`` times that of the ``days`` days before.

    Terms in fewer than ``least`` posts of the day are left out, and so is a day after ``days`` days without posts.
    """
    dated = history.filter(F.col("date").isNotNull() & F.col("text").isNotNull()).select("date", "text")
    forms = C.with_text_forms(C.match_terms(dated, lexicon.hate_terms))
    held = explode_present(forms, _terms(F.split("folded", " ")), "term", "date", (F.size("matched") > 0).alias("hateful"))
    counts = held.groupBy("date", "term").agg(F.count(F.lit(1)).alias("posts"), F.count_if("hateful").alias("hate_posts"))

    def earlier(count: str, *keys: str) -> Column:
        frame = Window.partitionBy(*keys).orderBy(F.unix_date("date")).rangeBetween(-days, -1)
        return F.coalesce(F.sum(count).over(frame), F.lit(0))

    # One row per day.
    totals = dated.groupBy("date").agg(F.count(F.lit(1)).alias("day_posts"))
    totals = totals.withColumn("before_posts", earlier("day_posts"))
    rows = join_checked(counts.withColumn("before", earlier("posts", "term")).filter(F.col("posts") >= least), totals, "date")
    return rows.filter(F.col("posts") * F.col("before_posts") > F.col("before") * F.col("day_posts") * growth).select(
        "date", "term", "posts", "day_posts", "before", "before_posts", "hate_posts")
