"""Per-post classification operators: each adds columns to a batch or streaming DataFrame.

The analysis of a post depends on its text alone. It is computed in three narrow projections
(cleaned and folded text, lexicon hits, scores), so no stage re-cleans the text and the whole chain stays
inside one pipelined stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.functions import text as T
from vigia.functions.numeric import scaled
from vigia.lexicon import DEFAULT, Lexicon

ANALYSIS_COLUMNS = (
    "text_preview", "is_hate_speech", "hate_words", "is_terruco", "terruco_matches", "sentiment",
    "political_classification", "discrimination_types", "toxicity_score", "needs_review",
)


def clean_posts(df: DataFrame, text_col: str = "text", out: str = "cleaned") -> DataFrame:
    """Add the matching form of the text (see :func:`vigia.functions.text.clean_text`)."""
    return df.withColumn(out, T.clean_text(F.col(text_col)))


def fold_posts(df: DataFrame, text_col: str = "text", out: str = "folded") -> DataFrame:
    """Add the cleaned text with accents removed."""
    cleaned = df.withColumn("_cleaned", T.clean_text(F.col(text_col)))
    return cleaned.withColumn(out, T.fold_accents(F.col("_cleaned"))).drop("_cleaned")


def bound(df: DataFrame, value, name: str) -> DataFrame:
    """Add ``value`` as column ``name`` through a one-row generator.

    A filter on a column derived from a projection is rewritten by the optimizer in terms of the
    projection's expressions, so every reference would recompute the text cleaning. A generator's
    output is a plain column to the filters above it, so the cleaning runs once per row.
    """
    return df.select("*", F.inline(F.array(F.struct(value.alias(name)))))


def with_text_forms(df: DataFrame, text_col: str = "text") -> DataFrame:
    cleaned = bound(df, T.clean_text(F.col(text_col)), "cleaned")
    return bound(cleaned, T.fold_accents(F.col("cleaned")), "folded")


def match_terms(df: DataFrame, terms, text_col: str = "text", out: str = "matched") -> DataFrame:
    """Add the vocabulary terms present as whole words or phrases (accents ignored, plural allowed)."""
    forms = with_text_forms(df, text_col)
    words = F.split(F.col("folded"), " ")
    return forms.withColumn(out, T.match_terms_by_words(words, F.col("folded"), list(terms))).drop(
        "cleaned", "folded")


def with_lexicon_hits(df: DataFrame, lexicon: Lexicon = DEFAULT, text_col: str = "text") -> DataFrame:
    """Flat lexicon results: hate words, terror-branding matches, side hits, types, sentiment sums."""
    forms = with_text_forms(df, text_col).withColumn("_words", F.split(F.col("folded"), " "))
    folded, cleaned, words = F.col("folded"), F.col("cleaned"), F.col("_words")
    return forms.select(
        "*",
        T.match_terms_by_words(words, folded, lexicon.hate_terms).alias("hate_words"),
        T.find_patterns(cleaned, lexicon.terruco_patterns).alias("terruco_matches"),
        F.size(T.match_terms_by_words(words, folded, lexicon.left_terms)).cast("long").alias("left_hits"),
        F.size(T.match_terms_by_words(words, folded, lexicon.right_terms)).cast("long").alias(
            "right_hits"),
        T.labels_by_word_terms(words, folded, lexicon.discrimination).alias("discrimination_types"),
        T.sentiment_sum(cleaned, lexicon.positive_words, lexicon.negative_words,
                        lexicon.negations).alias("sentiment_sum"),
        T.token_count(cleaned).alias("token_count"),
    ).drop("_words")


def with_scores(df: DataFrame, lexicon: Lexicon = DEFAULT, text_col: str = "text") -> DataFrame:
    """Flat analysis columns, scores kept as exact integer thousandths next to their doubles."""
    hits = with_lexicon_hits(df, lexicon, text_col)
    s_sum, n_tok = F.col("sentiment_sum"), F.col("token_count")
    left, right = F.col("left_hits"), F.col("right_hits")
    staged = hits.select(
        "*",
        (F.size("hate_words") > 0).alias("is_hate_speech"),
        (F.size("terruco_matches") > 0).alias("is_terruco"),
        T.sentiment_thousandths(s_sum, n_tok).alias("sentiment_th"),
        T.sentiment_label(s_sum, n_tok).alias("sentiment_label"),
        T.polarization_thousandths(left, right).alias("polarization_th"),
        T.polarization_label(left, right).alias("political_label"),
    )
    tox = T.toxicity_thousandths(F.col("is_hate_speech"), F.col("is_terruco"),
                                 F.size("discrimination_types"), F.col("sentiment_th"),
                                 len(lexicon.discrimination))
    return staged.select(
        "*",
        scaled(F.col("sentiment_th"), 1000).alias("sentiment_score"),
        scaled(F.col("polarization_th"), 1000).alias("polarization_index"),
        tox.alias("toxicity_th"),
        scaled(tox, 1000).alias("toxicity_score"),
        (tox > 500).alias("needs_review"),
        T.preview(F.col(text_col), 100).alias("text_preview"),
    )


def sentiment_struct(score: Column, label: Column) -> Column:
    return F.struct(score.alias("score"), label.alias("label"))


def political_struct(label: Column, left: Column, right: Column, index: Column) -> Column:
    scores = F.create_map(F.lit("izquierda"), left.cast("long"), F.lit("derecha"), right.cast("long"))
    return F.struct(label.alias("label"), scores.alias("scores"), index.alias("polarization_index"))


def analysis_columns() -> list[Column]:
    """The nested classified-record columns, built from :func:`with_scores` output."""
    return [
        F.col("text_preview"),
        F.col("is_hate_speech"),
        F.col("hate_words"),
        F.col("is_terruco"),
        F.col("terruco_matches"),
        sentiment_struct(F.col("sentiment_score"), F.col("sentiment_label")).alias("sentiment"),
        political_struct(F.col("political_label"), F.col("left_hits"), F.col("right_hits"),
                         F.col("polarization_index")).alias("political_classification"),
        F.col("discrimination_types"),
        F.col("toxicity_score"),
        F.col("needs_review"),
    ]


def classify_posts(df: DataFrame, lexicon: Lexicon = DEFAULT, text_col: str = "text",
                   keep: list[str] | None = None) -> DataFrame:
    """The full per-post analysis record next to the ``keep`` columns (default: all input columns).

    Adds ``text_preview`` (first 100 code points), hate words, terror-branding matches, sentiment,
    political classification, discrimination types, toxicity and the review flag.
    """
    keep_cols = list(df.columns) if keep is None else list(keep)
    scored = with_scores(df, lexicon, text_col)
    return scored.select(*[F.col(c) for c in keep_cols], *analysis_columns())


def flags(df_scored: DataFrame) -> DataFrame:
    """Boolean flags used by the monitors, from :func:`with_scores` output."""
    return df_scored.select(
        "*",
        (F.size("discrimination_types") > 0).alias("is_discrimination"),
        (F.col("polarization_th") > 300).alias("is_political"),
    )


def classify_topics(df: DataFrame, lexicon: Lexicon = DEFAULT, text_col: str = "text",
                    out: str = "topics") -> DataFrame:
    """Multi-label campaign topics of the lower-cased, accent-folded raw text; ``['otros']`` if none.

    URLs and mentions are not removed and no plural ending is allowed.
    """
    lowered = df.withColumn("_topic_text", F.lower(F.coalesce(F.col(text_col), F.lit(""))))
    staged = lowered.withColumn("_topic_text", T.fold_accents(F.col("_topic_text"))).withColumn(
        "_topic_words", F.split(F.col("_topic_text"), f"[^{T.WORD}]+"))
    found = staged.withColumn(
        "_topics_found", T.labels_by_words(F.col("_topic_words"), F.col("_topic_text"), lexicon.topics))
    labels = F.when(F.size("_topics_found") == 0, F.array(F.lit("otros"))).otherwise(
        F.col("_topics_found"))
    return found.withColumn(out, labels).drop("_topic_text", "_topic_words", "_topics_found")
