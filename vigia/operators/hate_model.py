"""A trained hate-speech classifier beside the lexicon: logistic regression on words and word pairs.

It learns from annotated tweets, is saved as a pipeline and scores any text. What it says about a text depends
on that text alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.functions import text as X
from vigia.lexicon import DEFAULT, STOP_WORDS, Lexicon
from vigia.operators import classify as C


def annotated(tweets: DataFrame) -> DataFrame:
    """Tweets whose hate flag is exactly '0' or '1', as ``gold``; a null text is empty."""
    return tweets.filter(F.col("hs").isin("0", "1")).select("tweet_id", F.coalesce("text", F.lit("")).alias("text"), (F.col("hs") == "1").alias("gold"))


def held_out(tweet_id: Column) -> Column:
    """Tweets kept for testing, three in sixteen, by a checksum of their id."""
    return F.left(F.md5(tweet_id), F.lit(1)).isin("0", "1", "2")


def _with_words(df: DataFrame) -> DataFrame:
    """``words`` and ``pairs`` of neighbouring words of the folded text."""
    forms = C.with_text_forms(df).withColumn("words", F.filter(F.split("folded", " "), lambda w: w != ""))
    after = F.slice("words", F.lit(2), F.greatest(F.size("words"), F.lit(1)))
    pairs = F.zip_with(F.slice("words", F.lit(1), F.greatest(F.size("words") - 1, F.lit(0))), after, lambda a, b: F.concat_ws(" ", a, b))
    return forms.withColumn("pairs", pairs).drop("cleaned", "folded")


def fit_hate_model(tweets: DataFrame, features: int = 1 << 16, penalty: float = 0.2) -> PipelineModel:
    """Fit on annotated tweets (``text``, ``gold``); at least one of each class is needed."""
    stages = []
    for col in ("words", "pairs"):
        stages += [HashingTF(inputCol=col, outputCol=f"{col}_tf", numFeatures=features, binary=True),
                   IDF(inputCol=f"{col}_tf", outputCol=f"{col}_idf", minDocFreq=2)]
    stages += [VectorAssembler(inputCols=["words_idf", "pairs_idf"], outputCol="features"),
               LogisticRegression(regParam=penalty, standardization=False, maxIter=30)]
    return Pipeline(stages=stages).fit(_with_words(tweets).withColumn("label", F.col("gold").cast("double")))


def score_texts(posts: DataFrame, model: PipelineModel, keep: Sequence[str], lexicon: Lexicon = DEFAULT) -> DataFrame:
    """The ``keep`` columns with ``lexicon`` (does the hate lexicon find a term), ``score`` (probability of hate) and ``predicted``."""
    texts = posts.select(*keep, F.coalesce("text", F.lit("")).alias("text"))
    words = C.match_terms(texts, lexicon.hate_terms).withColumn("lexicon", F.size("matched") > 0).drop("matched")
    scored = model.transform(_with_words(words)).withColumn("score", vector_to_array("probability")[1])
    return scored.select(*keep, "lexicon", "score", (F.col("score") >= 0.5).alias("predicted"))


def lexicon_gaps(tweets: DataFrame, lexicon: Lexicon = DEFAULT, least: int = 5) -> DataFrame:
    """Words typical of hateful tweets that the hate lexicon lacks, with their smoothed log odds.

    ``hateful`` and ``other`` are the annotated tweets with the word, each counted once; words in fewer than ``least`` are
    left out, as are short words and stop words.
    """
    stops = [X.normalize_term(w) for w in STOP_WORDS]
    rows = C.with_text_forms(tweets).select("gold", F.explode(F.array_distinct(F.split("folded", " "))).alias("word"))
    counts = rows.groupBy("word").agg(F.count_if("gold").alias("hateful"), F.count_if(~F.col("gold")).alias("other"))
    usual = counts.filter((F.length("word") > 3) & ~F.col("word").isin(stops) & (F.col("hateful") + F.col("other") >= least))
    # A word stands for a term of the lexicon if it is found in it when it stands alone.
    new = C.match_terms(usual, lexicon.hate_terms, "word").filter(F.size("matched") == 0).drop("matched")
    totals = tweets.agg(F.count_if("gold").alias("h"), F.count_if(~F.col("gold")).alias("n")).first()
    weight = F.log(((F.col("hateful") + 1) / (totals["h"] + 2)) / ((F.col("other") + 1) / (totals["n"] + 2)))
    return new.select("word", "hateful", "other", weight.alias("weight")).filter("weight > 0")
