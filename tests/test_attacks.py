"""Attacked accounts, incidents and emerging terms against plain Python on the odd (dirty) tables and built rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from tests import textmodel
from vigia import lexicon as LX
from vigia.operators import archive as A
from vigia.operators import attacks
from vigia.operators.history import dedup_posts
from vigia.sources.tables import read_table


def mentioned(text):
    plain, found = textmodel.without_links((text or "").lower()), set()
    for at, char in enumerate(plain):
        end = textmodel.run_end(plain, at + 1, textmodel.in_word)
        if char == "@" and end > at + 1 and not (at and textmodel.in_word(plain[at - 1])):
            found.add(plain[at + 1:end])
    return found


def hateful(text):
    return bool(textmodel.present(LX.HATE_TERMS, textmodel.fold(textmodel.clean(text))))


@pytest.fixture(scope="module")
def posts(spark, odd):
    """Raw posts and some made up for the test: mentions in odd places, and two attacks on one account."""
    raw = read_table(spark, odd, "raw_posts")
    insult, at = LX.HATE_TERMS[0], dt.datetime(2026, 3, 1, 23, 59)
    texts = [f"@Ana {insult}", f"@ana @ANA {insult} @", f"ana@correo.pe {insult}", f"@Ana@red.pe {insult}", "hola @ana", f"http://x.pe/@ana {insult}"]
    rows = [(f"made-up-{i}", t, author, at + dt.timedelta(minutes=i), 0, i) for i, (t, author) in enumerate(
        zip(texts, ("a", "b", "a", "a", "c", ""), strict=True))]
    made = spark.createDataFrame(rows, "post_id string, text string, author string, broker_ts timestamp, kafka_partition int, kafka_offset long")
    return raw.unionByName(made, allowMissingColumns=True).cache()


def test_attacked_accounts(posts):
    kept = dedup_posts(posts, ("post_id", "text", "author", "broker_ts"))
    named = defaultdict(list)
    for r in kept.collect():
        for account in mentioned(r.text):
            named[account].append((hateful(r.text), r.author or None, r.broker_ts))
    expected = {}
    for account, found in named.items():
        hits = [(author, at) for attack, author, at in found if attack]
        days = defaultdict(set)
        for author, at in hits:
            days[at.date()] |= {author} - {None}
        if hits:
            expected[account] = (len(found), len(hits), len({a for a, _ in hits} - {None}), max(map(len, days.values())),
                                 min(at for _, at in hits), max(at for _, at in hits))
    assert expected["ana"][1] >= 3 and expected["ana"][2] >= 2
    assert {r.account: tuple(r)[1:] for r in attacks.attacked_accounts(kept).collect()} == expected


@pytest.mark.parametrize(("threshold", "gap"), [(1, 300), (2, 3600)])
def test_incidents(posts, threshold, gap):
    toxic = [r for r in posts.collect() if (found := textmodel.analyse(r.text)) and (found["is_hate_speech"] or found["is_terruco"])]
    totals = Counter()
    for r in toxic:
        found = textmodel.analyse(r.text)
        second = int(r.broker_ts.replace(tzinfo=dt.UTC).timestamp())
        totals[second - second % 30 + 30] += found["is_hate_speech"] + found["is_terruco"]
    series = []
    for end in sorted(e for e, n in totals.items() if n >= threshold):
        if series and end - series[-1][-1] <= gap:
            series[-1].append(end)
        else:
            series.append([end])
    expected, labels = set(), [name for name, _ in LX.TOPIC_KEYWORDS] + ["otros"]
    for ends in series:
        first, last = (dt.datetime.fromtimestamp(t, dt.UTC).replace(tzinfo=None) for t in (ends[0] - 30, ends[-1]))
        inside = [r for r in toxic if first <= r.broker_ts < last]
        authors = Counter(r.author for r in inside if r.author)
        topics = Counter(t for r in inside for t in textmodel.topics(r.text))
        top = min(authors, key=lambda a: (-authors[a], a), default=None)
        expected.add((first, last, len(ends), max(totals[e] for e in ends), len(inside), len(authors), top, authors[top] if top else 0,
                      min(topics, key=lambda t: (-topics[t], labels.index(t)))))
    got = attacks.incident_report(posts, threshold=threshold, gap_s=gap).collect()
    assert len(expected) > 1 and len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_emerging_terms(spark, odd):
    values = A.topic_values(read_table(spark, odd, "classified_topic")).union(A.file_values(read_table(spark, odd, "classified_files")))
    history = A.consolidate(values).select("date", "text")
    # A slogan made up for the test appears on the ninth day, after a gap too long to compare with.
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=d) for d in (0, 1, 8, 8, 8, 20)]
    made = [(day, f"marcha número {i}, #TodosFuera {'PLAZA central' if n > 1 else 'de siempre'}") for n, day in enumerate(days) for i in range(4)]
    history = history.union(spark.createDataFrame(made, "date date, text string")).cache()
    stops = {textmodel.fold(w.lower()) for w in LX.STOP_WORDS}
    totals, counts, hate = Counter(), Counter(), Counter()
    for r in history.collect():
        if r.date is None or r.text is None:
            continue
        words = [w if len(w) > 3 and w not in stops else None for w in textmodel.fold(textmodel.clean(r.text)).split(" ")]
        terms = {w for w in words if w} | {f"{a} {b}" for a, b in zip(words, words[1:]) if a and b}
        totals[r.date] += 1
        counts.update((r.date, t) for t in terms)
        if hateful(r.text):
            hate.update((r.date, t) for t in terms)
    expected = set()
    for (day, term), n in counts.items():
        week = [day - dt.timedelta(days=d) for d in range(1, 8)]
        before, before_posts = sum(counts[d, term] for d in week), sum(totals[d] for d in week)
        if n > 5 and n * before_posts > 2 * before * totals[day]:
            expected.add((day, term, n, totals[day], before, before_posts, hate[day, term]))
    assert {"plaza central", "plaza"} <= {e[1] for e in expected}
    assert {tuple(r) for r in attacks.emerging_terms(history).collect()} == expected
