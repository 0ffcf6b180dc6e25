"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import re

from vigia.operators import corpus
from vigia.plans import batch, monitors


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_reads_only_needed_columns(spark, sf001):
    plan = plan_of(batch.history_by_source(spark, sf001))
    read = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    columns = {c.split("#")[0] for c in read.split(",")}
    assert columns == {"post_id", "text", "source", "kafka_partition", "kafka_offset", "broker_ts"}


def test_deduplication_combines_map_side(spark, sf001):
    plan = plan_of(batch.dedup_posts(spark, sf001))
    assert "partial_min_by" in plan


def test_top_n_per_topic_limits_before_the_shuffle(spark, sf001):
    plan = plan_of(monitors.recent_by_topic(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_topic_explode_does_not_repeat_matching_below_the_shuffle(spark, sf001):
    plan = plan_of(monitors.topic_counts(spark, sf001))
    scan_side = plan.split("RoundRobinPartitioning")[-1]
    assert "RLIKE" not in scan_side.upper() and "arrays_overlap" not in scan_side


def test_filters_on_the_analysis_clean_the_text_once(spark, sf001):
    plan = plan_of(batch.top_keywords(spark, sf001))
    assert plan.count("translate(") == 1 and plan.count("(?:http|www)") == 1


def test_sliding_windows_do_not_copy_posts_per_window(spark, sf001):
    plan = plan_of(monitors.sliding_trends(spark, sf001))
    assert "Expand" not in plan
    # The only generator spreads bucket counts: the bucket aggregation (partial and final) is below it.
    below_generator = plan.split("Generate explode")[1]
    assert plan.count("Generate explode") == 1 and below_generator.count("HashAggregate") >= 2


def test_component_rounds_read_checkpointed_edges(spark, sf001):
    plan = plan_of(batch.term_graph_components(spark, sf001))
    assert "translate(" not in plan and "FileScan parquet" not in plan


def test_term_and_party_search_lower_each_text_once(spark, sf001):
    for job in (batch.cooccurrence_edges, batch.party_mentions):
        plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("lower(text") == 1


def test_timeline_reads_only_its_time_range(spark, sf001):
    plan = monitors.timeline(spark, sf001)._jdf.queryExecution().toString()
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(broker_ts", plan)


def test_large_caps_need_no_single_task_window(spark):
    texts = spark.range(6000).selectExpr("0L AS entry_order", "'d' AS dataset", "concat('text ', id) AS text", "id AS row_index")
    caps = spark.createDataFrame([(0, 5000), (1, 0)], "entry_order bigint, max_rows bigint")
    kept = corpus.cap_per_source(texts, caps)
    assert "Window" not in plan_of(kept)
    assert kept.count() == 5000 and kept.agg({"row_index": "max"}).first()[0] == 4999
