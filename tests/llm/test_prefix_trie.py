"""The prefix trie against one built from a dictionary. All chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from vigia.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, shard string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def dictionary_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
            if d:
                children[tuple(turns[:d - 1])].add(tuple(turns[:d]))
        ends[tuple(turns)].append(conv)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * len(node[-1][1] if node else "")
    return {(m[0], len(node), members[node[:-1]][0] if node else None, len(m), len(children[node]), leaves[node], saved[node],
             hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()) for node, m in members.items()}


def rebuilt(rows) -> dict[int, list[tuple[str, str]]]:
    """Conversations with the openings that the query gives them."""
    own = defaultdict(list)
    for conv, turn, role, text, *_ in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        own[conv].append((role or "", text or ""))
    out = {}
    for conv, turns in own.items():
        h = zlib.crc32(str(conv).encode()) % 6
        out[conv] = own.get(conv - conv % 100, [])[:h] + turns[h:]
    return out


def queried(spark, folder, rows) -> list[tuple]:
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/conversations.parquet")
    return [tuple(r) for r in prefix_trie.conversation_prefixes(spark, folder).select(COLUMNS).collect()]


def test_closing_parentheses():
    """Every "(" finds its ")", near or many blocks away."""
    draw = random.Random(4)
    for size in (1, 5, 70, 3000):
        signs, depth = [1], 1
        while len(signs) < size:
            step = 1 if depth == 1 or draw.random() < 0.5 else -1
            signs.append(step)
            depth += step
        signs = np.array(signs + [-1] * depth)
        stack, partner = [], {}
        for i, s in enumerate(signs):
            if s > 0:
                stack.append(i)
            else:
                partner[stack.pop()] = i
        opens = np.flatnonzero(signs > 0)
        assert prefix_trie.find_close(np.cumsum(signs), opens).tolist() == [partner[i] for i in opens]


@pytest.mark.parametrize("shard", [3, 40, 250_000])
def test_shards_merge_to_one_trie(spark, scratch_dir, monkeypatch, shard):
    """Copies, common openings, and conversations that are a part of others, cut at many places."""
    monkeypatch.setattr(prefix_trie, "SHARD", shard)
    draw = random.Random(shard)
    rows = []
    for conv in range(160):
        turns = [("user", "same start")] * (conv % 3 > 0) + [(draw.choice("ab"), draw.choice(["x", "yy", "ñandú"])) for _ in range(draw.randrange(1, 6))]
        turns = [("user", "copy"), ("bot", "of a group")] if conv % 4 == 0 else turns
        rows += [(conv * 7, i, role, text, "x") for i, (role, text) in enumerate(turns)]
    found = queried(spark, scratch_dir, rows)
    assert len(found) == len(set(found))
    assert set(found) == dictionary_trie(rebuilt(rows))


def test_odd_turns(spark, scratch_dir):
    rows = [(100, None, None, None, None), (100, 0, "user", "a", None), (101, 0, "", "", "x"), (250, 3, "user", "b", "x"),
            (300, 1, "user", "long " * 50_000, None), (301, 1, "user", None, None)]
    found = queried(spark, scratch_dir, [*rows, (None, 1, "user", "nobody's", None)])
    assert set(found) == dictionary_trie(rebuilt(rows)) and len(found) == len(set(found))


def test_no_conversations(spark, scratch_dir):
    assert queried(spark, scratch_dir, []) == []
