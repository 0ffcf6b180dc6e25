"""The stored history and the jobs over it, against plain Python on the odd (dirty) tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests import textmodel
from vigia import lexicon as LX
from vigia.operators import archive as A
from vigia.operators import campaigns
from vigia.plans import archive as plans
from vigia.sources.dated import read_dated, unused_folders
from vigia.sources.tables import read_table


def parsed(text):
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


@pytest.fixture(scope="module")
def values(spark, odd):
    topic, files = read_table(spark, odd, "classified_topic"), read_table(spark, odd, "classified_files")
    return A.topic_values(topic).union(A.file_values(files)).cache()


@pytest.fixture(scope="module")
def records(spark, odd):
    """Post id -> its records as (origin, record)."""
    found = defaultdict(list)
    for r in read_table(spark, odd, "classified_topic").collect():
        found["topic", r.value] = parsed(r.value)
    for r in read_table(spark, odd, "classified_files").collect():
        if not any(part[:1] in (".", "_") for part in r.file.split("/")):
            found["files", r.line] = parsed(r.line)
    posts = defaultdict(list)
    for (origin, _), record in found.items():
        if record and isinstance(record.get("post_id"), str):
            posts[record["post_id"]].append((origin, record))
    return posts


@pytest.fixture(scope="module")
def history(values):
    return A.consolidate(values).cache()


def moment(record):
    return dt.datetime.fromisoformat(record["processed_at"]) if record.get("processed_at") else None


def test_history_holds_one_whole_record_per_post(history, records):
    rows = {r.post_id: r for r in history.collect()}
    assert set(rows) == set(records) and history.count() == len(rows)
    for post_id, row in rows.items():
        found = records[post_id]
        assert row.in_topic == any(o == "topic" for o, _ in found) and row.in_files == any(o == "files" for o, _ in found)
        times = [moment(r) for _, r in found if moment(r)]
        first = [r for _, r in found if moment(r) == (min(times) if times else None)]
        assert any((row.text, row.author, row.toxicity_score, row.is_hate_speech) == tuple(
            r.get(k) for k in ("text", "author", "toxicity_score", "is_hate_speech")) for r in first)
        assert row.date == (min(times).astimezone(dt.timezone.utc).date() if times else None)


def test_merging_in_parts_and_twice(spark, values, history, scratch_dir):
    store, bad = f"{scratch_dir}/history", f"{scratch_dir}/bad"
    half = F.pmod(F.xxhash64("place", "position"), F.lit(2)) == 0
    key = ["post_id", "date", "in_topic", "in_files", "processed_at"]
    for part in (values.filter(half), values.filter(~half), values):
        A.merge_history(spark, store, part)
        A.merge_rejected(spark, bad, part)
    found = read_dated(spark, store, A.HISTORY)
    assert sorted(map(str, found.select(key).collect())) == sorted(map(str, history.select(key).collect()))
    # The third merge had nothing new: no version was added.
    assert len(spark.read.text(f"{store}/_versions").select(F.input_file_name()).distinct().collect()) == 2
    rejected = spark.read.option("basePath", bad).parquet(*[f"{bad}/change=*"])
    newest = A.rejected_values(values)
    assert newest.count() > 0 and set(newest.select("place", "position").collect()) == set(rejected.select("place", "position").collect())
    assert unused_folders(spark, store) and not set(unused_folders(spark, store)) & {p.rsplit("/date=", 1)[0].removeprefix("file:") for p in found.inputFiles()}


def test_records_without_a_time_keep_their_fields(spark):
    # Records made up for the test.
    made = [("topic", "0", i, json.dumps(r)) for i, r in enumerate([
        {"post_id": "a", "text": "no time"}, {"post_id": "b", "text": "late", "processed_at": "2026-02-02T00:00:00+00:00"},
        {"post_id": "b", "text": "no time"}, {"post_id": None, "text": "x"}, {"post_id": "", "text": "blank id"}])]
    rows = A.consolidate(spark.createDataFrame(made, "found_in string, place string, position long, value string")).collect()
    assert {(r.post_id, r.text) for r in rows} == {("a", "no time"), ("b", "late"), ("", "blank id")}


def test_relabelling_twice_changes_nothing(spark, odd, scratch_dir):
    store = f"{scratch_dir}/history"
    before = {r.post_id: r for r in plans.consolidate_history(spark, odd, store, f"{scratch_dir}/bad").collect()}
    changes = {r.post_id: r for r in plans.relabel_history(spark, odd, store).collect()}
    after = {r.post_id: r for r in read_dated(spark, store, A.HISTORY).collect()}
    assert set(after) == set(before)
    for post_id, row in before.items():
        new = textmodel.analyse(row.text)
        assert (after[post_id].hate_words, after[post_id].toxicity_score, after[post_id].author) == (new["hate_words"], new["toxicity_score"], row.author)
        differs = any(row[k] != new[k] for k in ("is_hate_speech", "is_terruco", "needs_review"))
        assert (post_id in changes) == differs
        if differs:
            assert (changes[post_id].old_review, changes[post_id].new_review) == (row.needs_review, new["needs_review"])
    assert plans.relabel_history(spark, odd, store).count() == 0


def test_review_queue(history):
    entries = defaultdict(list)
    for r in history.collect():
        if textmodel.analyse(r.text)["needs_review"]:
            entries[textmodel.clean(r.text)].append(r)
    order = sorted(entries, key=lambda t: (-textmodel.analyse(t)["toxicity_score"], -len(entries[t]), t.encode()))
    rows = sorted(A.review_queue(history).collect(), key=lambda r: r.rank)
    assert [(r.rank, r.text) for r in rows] == list(enumerate(order, 1))
    for r in rows:
        assert r.posts == len(entries[r.text]) and r.authors == len({p.author for p in entries[r.text] if p.author})


def test_weekly_polarization(history):
    sides = defaultdict(lambda: [0, 0])
    for r in history.collect():
        if r.date and r.author:
            found = textmodel.analyse(r.text)
            week = r.date - dt.timedelta(days=r.date.weekday())
            sides[week, r.author][0] += found["left_hits"]
            sides[week, r.author][1] += found["right_hits"]
    for row in A.weekly_polarization(history).collect():
        hits = [s for (week, _), s in sides.items() if week == row.week and sum(s)]
        index = [abs(left - right) / (left + right) for left, right in hits]
        assert (row.authors, row.left_authors, row.one_sided) == (len(hits), sum(a > b for a, b in hits), index.count(1))
        assert row.avg_index == pytest.approx(sum(index) / len(index))


def linked_groups(texts: dict[str, str | None]) -> set[frozenset]:
    """Groups of texts found by comparing all pairs."""
    runs = {}
    for post_id, text in texts.items():
        words = textmodel.clean(text).split() if text is not None else []
        if len(words) >= 8:
            runs[post_id] = {tuple(words[i:i + 3]) for i in range(len(words) - 2)}
    group = {p: {p} for p in runs}
    ids = sorted(runs)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            if group[a] is not group[b] and 2 * len(runs[a] & runs[b]) >= len(runs[a] | runs[b]):
                merged = group[a] | group[b]
                group.update(dict.fromkeys(merged, merged))
    return {frozenset(g) for g in group.values()}


def test_campaigns_equal_all_pairs(history):
    rows = history.collect()
    authors = {r.post_id: r.author for r in rows}
    expected = {g for g in linked_groups({r.post_id: r.text for r in rows}) if len({authors[p] for p in g if authors[p]}) >= 3}
    found = defaultdict(set)
    for r in campaigns.copy_campaigns(history).collect():
        found[r.campaign].add(r.post_id)
        assert r.campaign <= r.post_id
    assert expected and {frozenset(g) for g in found.values()} == expected


def campaign_rows(spark, rows):
    return spark.createDataFrame(rows, "post_id string, author string, text string").withColumn("processed_at", F.lit(None).cast("timestamp"))


# The slogan is made up for the test.
SLOGAN = "todos juntos contra los corruptos de siempre este domingo en la plaza de armas a las diez".split()


def test_a_large_campaign_never_meets_all_pairs(spark):
    """Four thousand variants of one text hang together by a number of links in proportion to them."""
    rows = [(f"p{i:05}", f"a{i % 900}", " ".join(SLOGAN[:i % 17] + [f"x{i}"] + SLOGAN[i % 17:])) for i in range(4000)]
    rows += [(f"q{i}", f"b{i}", f"una frase distinta numero {i} que nadie mas escribe hoy {i * 7}") for i in range(50)]
    posts = campaign_rows(spark, rows)
    found = campaigns.copy_campaigns(posts)
    assert {(r.campaign, r.posts, r.authors) for r in found.collect()} == {("p00000", 4000, 900)}
    texts = posts.filter("post_id like 'p%'").select(F.col("post_id").alias("id"), campaigns._runs(F.split("text", " ")).alias("runs"))
    dealt = campaigns._leading_runs(texts).withColumn("parts", F.ceil(F.col("texts") / campaigns.CROWD)).withColumn(
        "part", F.pmod(F.xxhash64("id", "run"), F.col("parts")))
    assert campaigns._first_links(dealt).count() < 4000 * 4000 / 10


def test_small_campaigns_within_a_crowd_are_found_whole(spark, monkeypatch):
    """Many texts share one opening. Those of a small campaign rarely meet by chance, yet none is missed."""
    monkeypatch.setattr(campaigns, "CROWD", 4)
    monkeypatch.setattr(campaigns, "SHARED", 1)
    opening = " ".join(SLOGAN[:6])
    texts = {f"g{g:02}-{i}": f"{opening} " + " ".join(f"w{g}x{k}" for k in range(4)) + f" y{g}z{i}" for g in range(30) for i in range(3)}
    expected = {g for g in linked_groups(texts) if len(g) >= 3}
    found = defaultdict(set)
    for r in campaigns.copy_campaigns(campaign_rows(spark, [(p, p, t) for p, t in texts.items()])).collect():
        found[r.campaign].add(r.post_id)
    assert len(expected) > 1 and {frozenset(g) for g in found.values()} == expected


def test_texts_meet_without_their_runs(spark, monkeypatch):
    """Each text meets others once for many of its runs. Only pairs that may be alike are compared run by run."""
    monkeypatch.setattr(campaigns, "CROWD", 8)
    monkeypatch.setattr(campaigns, "BLOCK", 16)
    draw = random.Random(5)
    texts = {f"t{i:03}": " ".join(draw.choices("abcdefg", k=draw.choice([8, 20, 60]))) for i in range(300)}
    texts |= {f"u{i}": f"{texts[f't{i:03}']} x{i}" for i in range(0, 60, 3)}
    rows = spark.createDataFrame([*texts.items()], "id string, text string").select("id", campaigns._runs(F.split("text", " ")).alias("runs"))
    leading = campaigns._leading_runs(rows)
    assert not any(kind.startswith("array") for _, kind in leading.dtypes)
    found = defaultdict(set)
    for r in campaigns.similar_groups(rows).collect():
        found[r.component].add(r.id)
    assert {frozenset(g) for g in found.values() if len(g) > 1} == {g for g in linked_groups(texts) if len(g) > 1}


def test_delivery_audit(spark, odd, records, scratch_dir):
    messages = {}
    for r in read_table(spark, odd, "wire_messages").collect():
        value = parsed(r.value)
        if value is not None and isinstance(value.get("post_id"), str) and value["post_id"]:
            messages[r.topic, r.kafka_partition, r.kafka_offset] = (value["post_id"], r.broker_ts, r.value)
    answers = Counter()
    for place, value in {(r.kafka_partition, r.kafka_offset): r.value for r in read_table(spark, odd, "classified_topic").collect()}.items():
        record = parsed(value)
        if record and record.get("post_id") is not None:
            answers[record["post_id"]] += 1
    posts = defaultdict(list)
    for (topic, *_), (post_id, at, value) in messages.items():
        posts[topic, post_id].append((at, value))
    expected, lost = defaultdict(lambda: [0, 0, 0, 0]), Counter()
    for (topic, post_id), sent in posts.items():
        hour = min(sent)[0].replace(minute=0, second=0, microsecond=0)
        n = answers[post_id]
        for i, counts in enumerate((True, n > 0, n == 0, n > len(sent))):
            expected[topic, hour][i] += counts
        lost[topic] += n == 0
    got = plans.delivery_audit(spark, odd, f"{scratch_dir}/replay")
    assert {(r.topic, r.hour): [r.received, r.classified, r.missing, r.repeated] for r in got.collect()} == dict(expected)
    replay = spark.read.parquet(f"{scratch_dir}/replay")
    assert {r.topic: r["count"] for r in replay.groupBy("topic").count().collect()} == {t: n for t, n in lost.items() if n}
    assert all(parsed(r.value)["post_id"] and not answers[parsed(r.value)["post_id"]] for r in replay.collect())


def test_trained_model_ranks_unseen_tweets(spark, data_root, odd, scratch_dir):
    model = f"{scratch_dir}/model"
    rows = plans.hate_model(spark, f"{data_root}/sf0.1", model).collect()
    hate, other = [r.score for r in rows if r.gold], [r.score for r in rows if not r.gold]
    area = sum((h > o) + (h == o) / 2 for h in hate for o in other) / len(hate) / len(other)
    assert len(rows) >= 400 and area >= 0.75
    # Another job loads the saved model. The same text has the same score, whatever stands beside it.
    scored = plans.score_history(spark, odd, model)
    texts = A.consolidate(plans._values(spark, odd)).select("post_id", F.coalesce("text", F.lit("")).alias("text"))
    assert scored.count() == texts.count()
    assert scored.join(texts, "post_id").groupBy("text").agg(F.count_distinct("score").alias("n")).filter("n > 1").isEmpty()


def test_lexicon_gaps(spark, odd):
    tweets = [r for r in read_table(spark, odd, "labelled_tweets").collect() if r.hs in ("0", "1")]
    hateful, other = Counter(), Counter()
    for r in tweets:
        (hateful if r.hs == "1" else other).update(set(textmodel.fold(textmodel.clean(r.text)).split()))
    h, n = (sum(r.hs == flag for r in tweets) for flag in "10")
    stops = {textmodel.fold(w.lower()) for w in LX.STOP_WORDS}
    expected = {}
    for word in hateful | other:
        weight = math.log((hateful[word] + 1) / (h + 2) / ((other[word] + 1) / (n + 2)))
        if len(word) > 3 and word not in stops and hateful[word] + other[word] >= 5 and weight > 0 and not textmodel.present(LX.HATE_TERMS, word):
            expected[word] = (hateful[word], other[word], pytest.approx(weight))
    assert expected and {r.word: (r.hateful, r.other, r.weight) for r in plans.lexicon_gaps(spark, odd).collect()} == expected
