"""The whole preparation of a corpus on a few odd documents. All texts are made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row string, doc string"
BAD, GOOD = "you are a stupid idiot and a pathetic loser", "the weather in the valley was mild and the harvest was good this year"
PASSAGE = "which of the following rivers flows through the old capital of the northern province"


def words(seed: int, n: int = 40) -> str:
    """Harmless text of a few hundred different words."""
    draw = random.Random(seed)
    return " ".join(draw.choice("bdlmnrst") + draw.choice("aeiou") + draw.choice("ln") + draw.choice(["da", "mer", "ti", "o"]) for _ in range(n))


def written(spark, folder, rows):
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    labels = [(1000 + i, 1, i % 2) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality long, toxic long").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, folder)


def test_every_stage_on_odd_rows(spark, scratch_dir):
    rows = [(1000 + i, f"{BAD if i % 2 else GOOD} {words(i + 100)}", "en", "s", None, "r", "d") for i in range(200)]
    rows += [(1, words(1), "en", None, 5, "kept", None), (2, words(1), None, "s", None, None, "d"), (None, words(2), None, None, None, None, None),
             (3, None, None, None, None, None, None), (4, "", None, None, None, None, None), (5, f"{words(5)} {PASSAGE} {words(6)}", "en", "s", 1, "r", "d"),
             (6, f"{words(7)} write to anna.k12@example.com", "en", "s", 1, "r", "d"), (7, words(8, 20_000), "de", "s", 1, "r", "d"),
             (8, words(9), "en", "s", 1, "r", "d"), (8, words(10), "en", "s", 1, "r", "d")]
    found = written(spark, scratch_dir, rows).collect()
    ids = [r.doc_id for r in found if r.doc_id is None or r.doc_id < 1000]
    # Of copies the first stays (a missing text is as good as an empty one); the leak goes.
    assert sorted(ids, key=lambda i: (i is None, i or 0)) == [1, 3, 6, 7, 8, 8, None]
    toxic = sum(r.doc_id % 2 for r in found if r.doc_id and r.doc_id >= 1000)
    assert toxic <= 10 and len(found) - len(ids) >= 90


def test_personal_data_keeps_all_columns(spark):
    docs = spark.createDataFrame([(1, "write to anna.k12@example.com", "en", "s", 99, "r", "d")], DOCS)
    row = corpus_pipeline.replace_personal_data(spark, docs, "").first()
    assert (row.doc_id, row.lang, row.source, row.row, row.doc) == (1, "en", "s", "r", "d")
    assert "anna" not in row.text and row.n_chars == len(row.text)


def test_empty_corpus(spark, scratch_dir):
    assert written(spark, scratch_dir, []).count() == 0


def test_nothing_is_toxic_without_labels(spark, scratch_dir):
    docs = spark.createDataFrame([(1, words(1), "en", "s", 5, "r", "d"), (2, None, None, None, None, None, None)], DOCS)
    spark.createDataFrame([], "doc_id long, quality long, toxic long").write.parquet(f"{scratch_dir}/labels.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs, scratch_dir)
    assert kept.count() == 2 and kept.columns == docs.columns
