"""History and batch reports against brute-force pandas versions on the odd (dirty) tables."""

from __future__ import annotations

import itertools
import math
import re

import pandas as pd
import pytest

from tests import textmodel
from vigia.operators import history as H
from vigia.sources.tables import read_table


@pytest.fixture(scope="module")
def raw(spark, odd):
    return read_table(spark, odd, "raw_posts")


@pytest.fixture(scope="module")
def history(raw):
    return H.classified_history(raw).cache()


@pytest.fixture(scope="module")
def expected_history(raw):
    """Brute force: keep the earliest delivery per non-null id, then classify with the model."""
    pdf = raw.select(*H.POST_COLUMNS).toPandas()
    pdf = pdf[pdf["post_id"].notna()]
    pdf = pdf.sort_values(["broker_ts", "kafka_partition", "kafka_offset"], kind="stable")
    pdf = pdf.drop_duplicates("post_id", keep="first").reset_index(drop=True)
    analysis = pd.DataFrame([textmodel.analyse(t) for t in pdf["text"]])
    return pd.concat([pdf, analysis.drop(columns=["text_preview"])], axis=1)


def test_dedup_keeps_earliest_delivery(raw, expected_history):
    got = H.dedup_posts(raw).toPandas().set_index("post_id").sort_index()
    exp = expected_history.set_index("post_id").sort_index()
    assert list(got.index) == list(exp.index)
    assert (got["kafka_offset"] == exp["kafka_offset"]).all()


def test_totals_and_breakdowns(history, expected_history):
    e = expected_history
    t = H.history_totals(history).first()
    assert t["total_records"] == len(e)
    assert t["hate_speech_total"] == int(e["is_hate_speech"].sum())
    assert t["terruco_total"] == int(e["is_terruco"].sum())
    assert math.isclose(t["avg_toxicity_global"], e["toxicity_score"].mean(), rel_tol=1e-12)
    by_src = {r["source"]: r for r in H.history_by_source(history).collect()}
    exp_src = e.assign(source=e["source"].fillna("unknown")).groupby("source")
    assert set(by_src) == set(exp_src.groups)
    for name, g in exp_src:
        assert by_src[name]["total"] == len(g)
        assert by_src[name]["hate_count"] == int(g["is_hate_speech"].sum())
        assert math.isclose(by_src[name]["avg_toxicity"], g["toxicity_score"].mean(), rel_tol=1e-12)
    hourly = {r["hour"]: r["total"] for r in H.hourly_distribution(history).collect()}
    assert hourly == {int(h): len(g) for h, g in e.groupby(e["broker_ts"].dt.hour)}


def test_historical_report_nests_the_breakdowns(history):
    doc = H.historical_report(history).first()
    src = sorted((r["source"], r["total"]) for r in H.history_by_source(history).collect())
    assert [(s["source"], s["total"]) for s in doc["by_source"]] == src
    assert [d["date"] for d in doc["daily_trend"]] == sorted(d["date"] for d in doc["daily_trend"])
    assert sum(h["total"] for h in doc["hourly_distribution"]) == doc["total_records"]


def _components_by_search(edges):
    """Smallest reachable vertex of every endpoint, by breadth-first search."""
    adjacent = {}
    for a, b in edges:
        if a is None or b is None:
            continue
        adjacent.setdefault(a, set()).add(b)
        adjacent.setdefault(b, set()).add(a)
    result = {}
    for start in adjacent:
        seen, frontier = {start}, [start]
        while frontier:
            frontier = [n for v in frontier for n in adjacent[v] if n not in seen]
            seen.update(frontier)
        result[start] = min(seen)
    return result


def test_report_cycle_writes_each_report_once(spark, sf001, scratch_dir):
    import json
    import os

    from vigia.plans import batch
    from vigia.session import work_path

    stored = work_path(spark, "history")
    before = set(os.listdir(stored)) if os.path.isdir(stored) else set()
    got = {r["report"]: (r["file"], r["records"])
           for r in batch.batch_report_cycle(spark, sf001, scratch_dir).collect()}
    assert got == {name: (file, 1) for name, file in batch.REPORT_FILES.items()}
    with open(os.path.join(scratch_dir, batch.REPORT_FILES["keywords"])) as fh:
        written = json.load(fh)
    ranked = [(r["word"], r["count"]) for r in batch.top_keywords(spark, sf001).orderBy("rank").collect()]
    assert [(w["word"], w["count"]) for w in written["top_hate_keywords"]] == ranked
    assert set(os.listdir(stored)) <= before  # the shared history is gone
