"""Per-post text analysis: published and boundary examples, and a brute-force comparison with a
plain-Python model on the landed posts and on generated strings."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import textmodel
from vigia.functions import text as T
from vigia.operators import classify as C
from vigia.sources.tables import read_table

# The published worked example of the scoring rules.
WORKED_EXAMPLE = "Este serrano comunista quiere expropiar todo, terruco de mierda"

FIELDS = ["is_hate_speech", "hate_words", "is_terruco", "terruco_matches", "sentiment_score",
          "sentiment_label", "left_hits", "right_hits", "political_label", "polarization_index",
          "discrimination_types", "toxicity_score", "needs_review", "text_preview"]


def analyse(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    rows = C.with_scores(df).orderBy("i").collect()
    return [r.asDict() for r in rows]


def test_worked_example(spark):
    r = analyse(spark, [WORKED_EXAMPLE])[0]
    assert r["hate_words"] == ["serrano", "terruco", "comunista"]
    assert r["terruco_matches"] == ["terruco", "comunista"]
    assert (r["sentiment_score"], r["sentiment_label"]) == (-0.222, "negativo")
    assert (r["political_label"], r["left_hits"], r["right_hits"], r["polarization_index"]) == (
        "izquierda", 1, 0, 1.0)
    assert r["discrimination_types"] == ["racial", "regional"]
    assert r["toxicity_score"] == 0.822 and r["needs_review"]


@pytest.mark.parametrize("text,cleaned", [
    ("Hola @José mira https://x.pe/a #Perú!!", "hola mira perú"),
    ("ana@correo.pe", "ana pe"),
    ("awwww bien", "a bien"),
    ("  tabs\tand nbsp​zero  ", "tabs and nbsp zero"),
])
def test_cleaning(spark, text, cleaned):
    df = spark.createDataFrame([(text,)], "text string")
    assert C.clean_posts(df).first()["cleaned"] == cleaned


def test_folding_is_idempotent_and_handles_decomposed_accents(spark):
    df = spark.createDataFrame([("perú",), ("perú",), ("niño",), ("łódź ª ﬁ",)], "text string")
    folded = [r["folded"] for r in C.fold_posts(df).collect()]
    assert folded[0] == "peru" and folded[2] == "nino"
    assert folded[1] == "peru"  # the combining mark is not a word character, so it becomes a space
    assert folded[3] == "łodz ª ﬁ"


def test_folding_decomposes_hangul_and_multi_character_signs(spark):
    texts = ["한국어 perú", "각 힣", "ௌ ொ 𝅗𝅥 𝅘𝅥", "가😡", "x\U0001134by"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = df.select(T.fold_accents(F.col("text")).alias("f")).collect()
    assert [r["f"] for r in got] == [textmodel.fold(t) for t in texts]
    assert got[1]["f"] == "\u1100\u1161\u11a8 \u1112\u1175\u11c2"


@pytest.mark.parametrize("text,score,label", [
    ("no bueno", -1.0, "negativo"),
    ("no es bueno", 0.667, "positivo"),
    ("ladrón", 0.0, "neutro"),
    ("ladron", -1.0, "negativo"),
    ("bueno " + "x " * 19, 0.1, "neutro"),
    ("", 0.0, "neutro"),
])
def test_sentiment_boundaries(spark, text, score, label):
    r = analyse(spark, [text])[0]
    assert (r["sentiment_score"], r["sentiment_label"]) == (score, label)


def test_plural_and_phrase_matching(spark):
    r = analyse(spark, ["los caviares", "SELVATICO", "asiáticos de mierda", "comunistas",
                        "senderistas y narcoterrorista", "un gato negro"])
    assert r[0]["hate_words"] == ["caviares", "caviar"] and r[0]["terruco_matches"] == []
    assert r[1]["hate_words"] == ["selvático"]
    assert r[2]["hate_words"] == []
    assert r[3]["hate_words"] == ["comunista"] and r[3]["terruco_matches"] == []
    assert r[4]["terruco_matches"] == []
    assert r[5]["discrimination_types"] == ["racial"] and not r[5]["is_hate_speech"]
    assert r[5]["toxicity_score"] == 0.05


def test_polarization_tie_goes_left(spark):
    r = analyse(spark, ["huelga y empresa"])[0]
    assert (r["political_label"], r["polarization_index"]) == ("izquierda", 0.0)


def test_topics(spark):
    df = spark.createDataFrame([("robot en los barrios",), ("La ELECCIÓN en Perú Libre",),
                                ("@policia https://x.pe/corrupcion",), (None,)], "text string")
    got = [r["topics"] for r in C.classify_topics(df).collect()]
    assert got == [["otros"], ["politica"], ["seguridad", "corrupcion"], ["otros"]]


def _compare_with_model(rows):
    for r in rows:
        expected = textmodel.analyse(r["text"])
        for f in FIELDS:
            assert r[f] == expected[f], (f, r["text"], r[f], expected[f])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_model_on_landed_posts(spark, request, folder):
    root = request.getfixturevalue(folder)
    posts = read_table(spark, root, "raw_posts").select("text")
    rows = [r.asDict() for r in C.with_scores(posts).select("text", *FIELDS).collect()]
    assert rows
    _compare_with_model(rows)


def test_topics_match_model_on_landed_posts(spark, odd):
    posts = read_table(spark, odd, "raw_posts").select("text")
    for r in C.classify_topics(posts).collect():
        assert r["topics"] == textmodel.topics(r["text"]), r["text"]


_words = st.sampled_from([
    "terruco", "TERRUCOS", "caviares", "Cholo", "serranos", "Selvático", "feminazi", "no", "nunca",
    "jamás", "bueno", "mal", "mierda", "ladrón", "ladron", "huelga", "empresa", "Perú Libre",
    "libre mercado", "pituco de mierda", "#terruco", "@cholo", "http://x.pe", "ñ", "é", "é",
    "!!", ",", "\t", " ", "​", "senderista", "narcoterror", "comunista", "comunismo",
    "gato negro", "chino", "asiático de mierda", "😡", "_", "2026",
])


@settings(max_examples=40, deadline=None)
@given(st.lists(_words, min_size=0, max_size=12).map(" ".join))
def test_generated_text_matches_model(spark, text):
    _compare_with_model(analyse(spark, [text]))
