"""Secret scan: candidates by pattern, false positives removed by a random forest.

A candidate is a long run of key characters that has a digit in it or starts like a known kind of key. The forest judges its length, how often
its characters change class, how much of it is made of dictionary words, the path it was found under
and the words before it. It learns from labelled findings.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.llm.shared import ascii_lower, bound

_KEY = r"[A-Za-z0-9_/+-]"
#: How the keys of common services start.
PREFIXES = r"(?:AKIA|ASIA|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|sk-|[sr]k_live_|AIza)"
#: Up to two words before a candidate, then the candidate. Identifiers such as api_key are words joined by "_" or "-".
CANDIDATE = (rf"(?<!{_KEY})(?:\p{{L}}++(?:[_-]\p{{L}}++){{0,5}}+[\s\"'=:,.]{{1,6}}+){{0,2}}(?<!{_KEY})"
             rf"(?=[A-Za-z_/+-]{{0,200}}\d|{PREFIXES}){_KEY}{{12,}}+={{0,2}}")
NUMBERS = ("length", "digits", "changes", "variety", "dictionary")
WORDS = ("path", "before", "before_that")


def common_words(docs: DataFrame, size: int = 5000, text_col: str = "text") -> list[str]:
    """The dictionary: the ``size`` words of three letters or more found most often in all texts."""
    words = docs.select(F.explode(F.regexp_extract_all(ascii_lower(F.col(text_col)), F.lit(r"\p{L}{3,}"), F.lit(0))).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return [r[0] for r in counts.orderBy(F.desc("n"), "word").limit(size).collect()]


def find_candidates(docs: DataFrame, dictionary: list[str], id_col: str = "doc_id", text_col: str = "text",
                    path_col: str = "source") -> DataFrame:
    """Every candidate with what the forest looks at: id, ``at`` (its number in the text), ``secret`` and
    the columns of :data:`NUMBERS` and :data:`WORDS`. Null and empty texts have none."""
    found = docs.select(F.col(id_col), F.coalesce(F.col(path_col).cast("string"), F.lit("")).alias("path"), F.posexplode(
        F.regexp_extract_all(text_col, F.lit(CANDIDATE), F.lit(0))).alias("at", "match"))
    found = bound(found, secret=F.regexp_extract("match", rf"{_KEY}+=*$", 0))
    context = F.filter(F.split(ascii_lower(F.expr("left(match, length(match) - length(secret))")), r"[^\p{L}]+"), lambda w: w != "")
    length = F.length("secret")
    parts = F.regexp_extract_all(ascii_lower(F.col("secret")), F.lit("[a-z]{3,}"), F.lit(0))
    covered = F.aggregate(F.filter(parts, lambda w: w.isin(dictionary or [""])), F.lit(0), lambda n, w: n + F.length(w))
    changes = F.regexp_count("secret", F.lit(r"(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[a-z])(?=[A-Z])"))
    return found.withColumn("context", context).select(
        id_col, "at", "secret", "path", length.cast("double").alias("length"),
        (F.length(F.regexp_replace("secret", "[^0-9]", "")) / length).alias("digits"), (changes / length).alias("changes"),
        (F.size(F.array_distinct(F.split("secret", ""))) / length).alias("variety"), (covered / length).alias("dictionary"),
        F.coalesce(F.try_element_at("context", F.lit(-1)), F.lit("")).alias("before"),
        F.coalesce(F.try_element_at("context", F.lit(-2)), F.lit("")).alias("before_that"))


def train_forest(findings: DataFrame, trees: int = 20, depth: int = 8, seed: int = 7) -> PipelineModel | None:
    """Fit the forest on labelled findings: candidates with ``label`` 1 for a real secret, else 0. None without findings."""
    if findings.isEmpty():
        return None
    hasher = FeatureHasher(inputCols=[*NUMBERS, *WORDS], outputCol="features", numFeatures=512)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird")
    return Pipeline(stages=[hasher, forest]).fit(findings)


def score_candidates(candidates: DataFrame, forest: PipelineModel | None, limit: float = 0.5) -> DataFrame:
    """Candidates with ``score``, the forest's share of votes for a real secret, and ``is_secret``.

    Findings of one class teach that verdict for everything. Without a forest no candidate can be ruled out:
    all score 1.
    """
    # A forest that has seen no real secret has no votes for one.
    votes = F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))
    scored = forest.transform(candidates).withColumn("score", votes) if forest else candidates.withColumn("score", F.lit(1.0))
    return scored.select(*candidates.columns, "score", (F.col("score") >= limit).alias("is_secret"))
