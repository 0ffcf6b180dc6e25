"""Repeated passages, near copies, benchmark leaks and license mentions against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from vigia.llm import leaks, license_scan, near_copies, repeats

NORMAL = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def ascii_lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def some_texts(seed, rows, vocabulary=300, longest=260):
    """Random texts that share passages, copies and near copies, and a few odd ones."""
    rng = random.Random(seed)
    word = lambda: f"w{rng.randrange(vocabulary)}"
    shared = [[word() for _ in range(n)] for n in (30, 49, 50, 51, 64, 120)]
    texts = []
    for _ in range(rows):
        words = [word() for _ in range(rng.randrange(longest))]
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(words) + 1)
            words[at:at] = rng.choice(shared)
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
        if rng.random() < 0.3:
            copy = rng.choice(texts).split()
            if copy and rng.random() < 0.7:
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    return [None, "", " \n\t", "one", "same " * 170, "same " * 60, "a b " * 80, "É\u00a0é É", *texts]


def frame(spark, texts):
    rows = [(i * 3, t, "x") for i, t in enumerate(texts)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "doc_id long, text string, spans string")


def words_left(texts, window):
    first, out = {}, {}
    split = [re.findall("[^\x20\x09-\x0D]+", t or "") for t in texts]
    for i, words in enumerate(split):
        for j in range(len(words) - window + 1):
            first.setdefault(tuple(words[j:j + window]), i)
    for i, words in enumerate(split):
        gone = set()
        for j in range(len(words) - window + 1):
            if first[tuple(words[j:j + window])] < i:
                gone.update(range(j, j + window))
        out[i * 3] = (len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone))
    return out


@pytest.mark.parametrize("crowd", [1000, 0])
def test_repeats_are_removed_exactly(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    texts = some_texts(1, 150)
    got = {r[0]: tuple(r)[1:] for r in repeats.remove_repeats(frame(spark, texts)).collect()}
    assert got == words_left(texts, 50)


def test_repeats_of_odd_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.remove_repeats(none).collect() == []
    twice = spark.createDataFrame([(None, "a"), (1, "b"), (1, "b"), (1, "a")], "doc_id long, text string")
    assert sorted((str(r[0]), *r[1:]) for r in repeats.remove_repeats(twice).collect()) == [
        ("1", 1, 0, "a"), ("1", 1, 0, "b"), ("1", 1, 0, "b"), ("None", 1, 0, "a")]
    passage = " ".join(f"w{i}" for i in range(60))
    shared = spark.createDataFrame([(None, f"x {passage}"), (7, passage), (7, f"{passage} end"), (9, None)], "doc_id long, text string")
    assert {(r.doc_id, r.n_words, r.n_removed, r.text) for r in repeats.remove_repeats(shared).collect()} == {
        (7, 60, 0, passage), (7, 61, 60, "end"), (None, 61, 60, "x"), (9, 0, 0, "")}


def plain_fingerprint(text):
    words = ascii_lower(text).encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def groups_of(prints, limit):
    """The smallest id reachable over fingerprints within ``limit`` bits."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if label[b] < label[a] and (prints[a] ^ prints[b]).bit_count() <= limit:
                    label[a], changed = label[b], True
    return label


@pytest.mark.parametrize("pairwise", [64, 0])
def test_near_copies_equal_all_pairs(spark, monkeypatch, pairwise):
    monkeypatch.setattr(near_copies, "PAIRWISE", pairwise)
    texts = some_texts(2, 120, longest=900)
    expected = {i * 3: plain_fingerprint(t) for i, t in enumerate(texts)}
    got = near_copies.near_copies(frame(spark, texts)).collect()
    assert {r.doc_id: r.fp % (1 << 64) for r in got} == expected
    groups = groups_of(expected, 2)
    assert len(set(groups.values())) < len(set(expected.values()))
    assert {r.doc_id: r.component for r in got} == groups
    kept = near_copies.one_per_group(frame(spark, texts))
    assert kept.columns == ["doc_id", "text", "spans"]
    assert {r.doc_id for r in kept.collect()} == set(groups.values())


def test_thresholds_leave_no_pair_out():
    import numpy as np

    both = np.full((64, 64), 250.0) + np.eye(64) * 250
    for n in (10, 10**6, 10**11):
        parts = near_copies.plan_partitions(n, both / 1000 * n, 2)
        every = sorted(b for bits, _ in parts for b in bits)
        assert len(set(every)) == len(every)
        if sum(t for _, t in parts) == 0:
            assert len(parts) == 3 or any(len(bits) == 64 for bits, _ in parts)


def test_links_are_found_in_small_steps(spark):
    """One plan over all bit partitions takes much of the driver's memory."""
    prints = spark.range(3000).select(F.xxhash64("id").alias("fp"))
    plan = near_copies.links(prints, 2)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") <= 12


def test_near_copies_of_an_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert near_copies.near_copies(none).collect() == []
    assert near_copies.one_per_group(none).collect() == []


def test_rows_count_by_their_text_not_their_id(spark):
    a, b, c = ("one two three four five", "red green blue white black", "north south east west up")
    docs = spark.createDataFrame([(None, a), (1, b), (1, c), (1, c), (None, c)], "doc_id long, text string")
    kept = near_copies.one_per_group(docs).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(None, a), (1, b), (1, c)]))
    clean = leaks.without_leaks(docs, spark.createDataFrame([(1, a), (2, b)], "item_id long, text string")).collect()
    assert sorted(map(str, map(tuple, clean))) == sorted(map(str, [(1, c), (1, c), (None, c)]))


def plain_leaks(text, items, window=10):
    words = NORMAL.findall(ascii_lower(text))
    hit, found = set(), set()
    for item, passage in items:
        w = NORMAL.findall(ascii_lower(passage))
        for i in range(max(1, len(w) - window + 1) if w else 0):
            part = w[i:i + window]
            for j in range(len(words) - len(part) + 1):
                if words[j:j + len(part)] == part:
                    hit.update(range(j, j + len(part)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("limit, broadcast", [(50_000, 5_000_000), (1, 5_000_000), (1, 1)])
def test_leaks_equal_brute_force(spark, monkeypatch, limit, broadcast):
    monkeypatch.setattr(leaks, "SET_LIMIT", limit)
    monkeypatch.setattr(leaks, "BROADCAST_LIMIT", broadcast)
    texts = some_texts(3, 60)
    items = [(1, None), (2, ""), (3, "W1, w2"), (10, texts[12]), (9, texts[20].upper()), (5, "é É"), (None, texts[30])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in leaks.find_leaks(frame(spark, texts), benchmark).collect()}
    expected = {}
    for i, text in enumerate(texts):
        n, hit, found = plain_leaks(text, items)
        expected[i * 3] = (n, hit, [x for x in found if x != "None"])
    assert got == expected
    clean = {r.doc_id for r in leaks.without_leaks(frame(spark, texts), benchmark).collect()}
    assert clean == {i for i, (_, hit, _) in expected.items() if not hit}


def test_empty_benchmark_leaks_nothing(spark):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    docs = frame(spark, ["a b", None])
    assert [r.n_hit for r in leaks.find_leaks(docs, benchmark).collect()] == [0, 0]
    assert leaks.without_leaks(docs, benchmark).count() == 2


def test_license_phrases_equal_brute_force(spark):
    mit = dict(license_scan.NOTICES)["mit"].split()
    texts = [None, "", "Released under the MIT License. Under the mit license!", "CC-BY-NC", "cc by cc by nc nc",
             "Apache License, Version 2.0", "apache license version", " ".join(mit[:12] + ["now"] + mit[12:]),
             "the software " * 40, "mit license under the mit", "x " * 3000 + "under the mit license"]
    got = {r.doc_id: r for r in license_scan.scan_licenses(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words, places, labels = NORMAL.findall(ascii_lower(text)), [], set()
        for label, phrase in license_scan.PHRASES:
            p = phrase.split()
            at = [j for j in range(len(words)) if words[j:j + len(p)] == p]
            places += at
            labels |= {label} if at else set()
        row = got[i * 3]
        assert (row.n_words, row.places, row.phrase_labels) == (len(words), sorted(places), sorted(labels))
        assert set(labels) <= set(row.labels) and 0 <= row.score <= 1 and (row.score == 1 or not labels)
    assert got[21].labels == ["mit"]
    assert got[24].labels == got[27].labels == []


def test_short_forms_name_a_license(spark):
    cases = [("This work is licensed under the GNU General Public License, version 3.", ["gpl"]),
             ("Licensed under the GNU General Public License.", ["gpl"]), ("Under the GPL. Under the GPL.", ["gpl"]),
             ("Released under the BSD license", ["bsd"]), ("The general public license office", [])]
    got = {r.doc_id: r.labels for r in license_scan.scan_licenses(frame(spark, [t for t, _ in cases])).collect()}
    assert got == {i * 3: labels for i, (_, labels) in enumerate(cases)}


def test_sibling_licenses_are_told_apart(spark):
    work = "This work is licensed under a Creative Commons Attribution{} 4.0 International License. Commercial use is fine."
    notice = dict(license_scan.NOTICES[:8])["gpl"]
    cases = [(work.format(""), ["cc-by"]), (work.format("-NonCommercial"), ["cc-by-nc"]), (work.format("-ShareAlike"), ["cc-by-sa"]),
             (work.format("-NoDerivatives"), ["cc-by-nd"]), (work.format("-NonCommercial-ShareAlike"), ["cc-by-nc-sa"]),
             (work.format(" Non-Commercial No Derivatives"), ["cc-by-nc-nd"]), ("CC BY-NC-SA 4.0", ["cc-by-nc", "cc-by-nc-sa"]),
             ("CC BY-SA 4.0 / CC BY 4.0", ["cc-by", "cc-by-sa"]), (notice, ["gpl"]),
             (notice.replace("General", "Lesser General"), ["lgpl"]), (notice.replace("General", "Affero General"), ["agpl"]),
             ("licensed under the GNU Lesser General Public License, version 3", ["lgpl"])]
    got = {r.doc_id: r.labels for r in license_scan.scan_licenses(frame(spark, [t for t, _ in cases])).collect()}
    assert got == {i * 3: labels for i, (_, labels) in enumerate(cases)}


def test_documents_match_brute_force(spark, data_root):
    root = f"{data_root}/sf0.001"
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{root}/benchmark.parquet").collect()]
    for r in leaks.document_leaks(spark, root).collect():
        n, hit, found = plain_leaks(docs[r.doc_id], items)
        digest = hashlib.sha256(",".join(found).encode()).hexdigest()
        assert tuple(r) == (r.doc_id, n, hit, len(found), digest, hit > 0)
    ids = sorted(docs)
    expected = words_left([docs[i] for i in ids], 50)
    for r in repeats.document_repeats(spark, root).collect():
        n, gone, text = expected[ids.index(r.doc_id) * 3]
        assert tuple(r) == (r.doc_id, n, gone, hashlib.sha256(text.encode()).hexdigest())
    groups = groups_of({i: plain_fingerprint(t) for i, t in docs.items()}, 2)
    got = near_copies.document_near_copies(spark, root)
    assert {r.doc_id: r.component_id for r in got.collect()} == groups
    assert got.filter(F.length("fingerprint") != 16).count() == 0
