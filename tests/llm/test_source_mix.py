"""Mixing sources to target weights, against targets shared out step by step."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vigia.llm import source_mix

SCHEMA = "doc_id long, text string, source string, size string, docs long"


def shared_out(totals: dict, weights=(5, 2, 1), limit=3) -> dict:
    """Targets by sharing the excess again until no source is above its limit."""
    order = sorted(totals, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, open_sources, left = dict.fromkeys(order, 0.0), set(order), float(sum(totals.values()))
    while left > 1e-9 and open_sources:
        per = left / sum(weight[s] for s in open_sources)
        for s in open_sources:
            target[s] += per * weight[s]
        left = sum(max(0.0, target[s] - limit * totals[s]) for s in order)
        target = {s: min(t, limit * totals[s]) for s, t in target.items()}
        open_sources = {s for s in open_sources if target[s] < limit * totals[s]}
    return target


def collected(mixed):
    return sorted((r.doc_id is None, r.doc_id, r.source or "", r["size"], r.copies) for r in mixed.collect())


def test_targets_and_taken_words(spark):
    rows = [(i, "w " * (1 + i * 7919 % 97 + (3000 if i % 151 == 0 else 0)), s, None, None)
            for i, s in enumerate(["b"] * 2900 + ["a"] * 40 + ["ñ"] * 300 + [None] * 60 + ["one"])]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = source_mix.mix_sources(docs).cache()
    totals = {r.source: r.n for r in found.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    target = shared_out(totals)
    by_source = found.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"),
                                            F.first("source_size").alias("source_size"), F.count("*").alias("n"))
    for r in by_source.collect():
        assert r.target == pytest.approx(target[r.source])
        assert r.source_size == totals[r.source]
        assert abs(r.taken - r.target) <= (98 if r.n > 1 else r.source_size / 2)
    assert found.count() == len(rows) and found.filter("copies not between 0 and 3").isEmpty()
    assert collected(source_mix.mix_sources(docs.repartition(7))) == collected(found)


def test_average_copies_follow_the_share(spark):
    """Long and short documents are taken equally often over many seeds."""
    rows = [(i, "w " * (40 if i % 10 == 0 else 4), "a" if i < 400 else "b", None, None) for i in range(600)]
    docs = spark.createDataFrame(rows, SCHEMA).cache()
    runs = [source_mix.mix_sources(docs, weights=(1, 1), seed=s) for s in range(4)]
    for size in (4, 40):
        taken = [r.filter(f"source = 'a' and size = {size}").agg(F.avg("copies")).first()[0] for r in runs]
        share = runs[0].filter("source = 'a'").selectExpr("target / source_size").first()[0]
        assert sum(taken) / len(taken) == pytest.approx(share, abs=0.08)


def test_odd_rows(spark):
    rows = [(1, None, "a", "x", 1), (2, "", "a", None, None), (None, "one two", "a", None, None), (3, " \t", None, None, None),
            *[(4, "same row", "b", "y", 2)] * 5, (4, "another text here", "b", None, None)]
    found = source_mix.mix_sources(spark.createDataFrame(rows, SCHEMA))
    assert sorted((r.doc_id or 0, r["size"]) for r in found.collect()) == [(0, 2), (1, 0), (2, 0), (3, 0), *[(4, 2)] * 5, (4, 3)]
    assert found.filter("size = 0 and copies > 0").isEmpty()
    assert source_mix.mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []
    assert [r.copies for r in source_mix.mix_sources(spark.createDataFrame(rows[:2], SCHEMA)).collect()] == [0, 0]
