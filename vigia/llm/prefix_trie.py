"""Conversation prefix trie: what conversations share from their first turn on.

Conversations are sorted by their turns and cut into shards of even size. Each shard writes its part of the
trie as balanced parentheses: "(" enters a node, ")" leaves it, and the excess of open over closed ones is
the depth. Blocks of the excess with their smallest and largest value lead from a node to its closing
parenthesis, which delimits its subtree; everything else is a difference of running counts between the two.
Only the nodes on the border between shards, their spines, are spread over several shards. Their counts add
up, as each shard counts only what the one before it has not seen.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigia.llm.shared import stored
from vigia.session import reliable_checkpoint, ship_python_code
from vigia.sources.tables import read_table

#: Turns in a shard.
SHARD = 250_000
#: Parentheses in a block of the excess.
BLOCK = 64
_NODE = ("shard int, spine binary, parent_spine binary, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, "
         "n_children bigint, n_leaves bigint, saved_tokens bigint, ends array<bigint>")


class Trie(NamedTuple):
    """The ``nodes`` of a trie, and ``shared_ends``: the conversations that end in a node of several shards, in pieces."""

    nodes: DataFrame
    shared_ends: DataFrame


def turn_lists(conversations: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns``, a digest of role and text and the length of the text for each turn in order.

    A null turn number comes first, turns with one number are ordered by digest, and a null role or text is
    empty. Turns without a conversation id belong to no conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.left(F.sha2(F.concat_ws(":", F.length(role), role, text), 256), F.lit(32)))
    turn = F.struct("turn", digest.alias("digest"), F.length(text).alias("size"))
    lists = conversations.filter(F.col("conv_id").isNotNull()).select("conv_id", turn.alias("t")).groupBy("conv_id").agg(
        F.sort_array(F.collect_list("t")).alias("turns"))
    return lists.select("conv_id", F.transform("turns", lambda t: F.struct(t["digest"].alias("digest"), t["size"].alias("size"))).alias("turns"))


def find_close(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """The position of the closing parenthesis for each opening one: the next place with an excess one smaller."""
    target = excess[opens] - 1
    padded = np.concatenate((excess, np.full(-len(excess) % BLOCK, excess[-1])))
    low, high = [padded.reshape(-1, BLOCK).min(axis=1)], [padded.reshape(-1, BLOCK).max(axis=1)]
    while len(low[-1]) > 1:
        odd = len(low[-1]) % 2  # a lone last block is its own pair
        for tree, pick in ((low, np.minimum), (high, np.maximum)):
            row = np.concatenate((tree[-1], tree[-1][-1:])) if odd else tree[-1]
            tree.append(pick(row[::2], row[1::2]))

    at = opens + 1

    def scan(todo: np.ndarray) -> np.ndarray:
        """Step on within a block; returns those that reach its end."""
        over = []
        while len(todo):
            todo = todo[padded[at[todo]] != target[todo]]
            at[todo] += 1
            ended = at[todo] % BLOCK == 0
            over.append(todo[ended])
            todo = todo[~ended]
        return np.concatenate(over) if over else todo

    fresh = at % BLOCK == 0
    far = np.concatenate((np.flatnonzero(fresh), scan(np.flatnonzero(~fresh))))
    block, level = at[far] // BLOCK, np.full(len(far), -1)
    for i in range(len(low)):  # up: past the blocks without the target
        todo = np.flatnonzero(level < 0)
        here = np.minimum(block[todo], len(low[i]) - 1)
        holds = (low[i][here] <= target[far[todo]]) & (target[far[todo]] <= high[i][here])
        stop = holds & ((block[todo] % 2 == 1) | (i == len(low) - 1))
        level[todo[stop]] = i
        on = todo[~stop]
        block[on] = (block[on] + 1) // 2
    for i in range(len(low) - 1, 0, -1):  # down: to the first block with it
        down = np.flatnonzero(level == i)
        left = block[down] * 2
        holds = (low[i - 1][left] <= target[far[down]]) & (target[far[down]] <= high[i - 1][left])
        block[down], level[down] = left + ~holds, i - 1
    at[far] = block * BLOCK
    scan(far)
    return at


def _paths(digests: np.ndarray, depth: int) -> list[bytes]:
    """A key for each of the first ``depth`` + 1 nodes of a conversation."""
    running = hashlib.blake2b(digest_size=16)
    keys = [running.digest()]
    for digest in digests[:depth]:
        running.update(digest.tobytes())
        keys.append(running.digest())
    return keys


def encode_shard(ids: np.ndarray, starts: np.ndarray, digests: np.ndarray, sizes: np.ndarray, before: int, after: int) -> dict:
    """The nodes of sorted conversations; ``starts`` says where the turns of each begin in ``digests`` and ``sizes``.

    ``before`` and ``after`` are the turns that the first and last conversation share with their neighbours in
    other shards, -1 without one.
    """
    lengths = np.diff(starts)
    row = np.repeat(np.arange(len(ids)), lengths)
    turn = np.arange(starts[-1]) - starts[row]
    # Turns that each conversation shares with the one before it.
    new = np.ones(len(row), dtype=bool)
    both = np.flatnonzero((row > 0) & (turn < lengths[row - 1]))
    new[both] = (digests[both] != digests[starts[row[both] - 1] + turn[both]]).any(axis=1)
    shared = lengths.copy()
    np.minimum.at(shared, row[new], turn[new])

    opened = lengths - shared
    closed = np.concatenate(([0], lengths[:-1] - shared[1:]))
    runs = np.concatenate(([1], np.stack((closed, opened), axis=1).ravel(), [lengths[-1] + 1]))
    signs = np.repeat(np.resize([1, -1], len(runs)), runs)
    excess, is_open = np.cumsum(signs), signs > 0
    opens = np.flatnonzero(is_open)
    depth = excess[opens] - 1
    close = find_close(excess, opens)

    n = len(opens)
    node = np.arange(n)
    stop = np.cumsum(is_open)[close]  # nodes are numbered in the order of their "(", a subtree is a range
    ends = np.cumsum(opened)  # the node in which each conversation ends
    pieces = np.searchsorted(ends, np.arange(n + 1))
    first, last = pieces[:-1], pieces[stop]
    smallest = np.minimum.reduceat(np.append(ids, 0), np.stack((first, last), axis=1).ravel())[::2]
    members = last - first

    seen = node <= before  # by an earlier shard
    by_depth = np.lexsort((node, depth))
    order = depth[by_depth] * n + by_depth
    parent = np.append(-1, by_depth[np.searchsorted(order, (depth[1:] - 1) * n + node[1:]) - 1])
    children = np.bincount(parent[1:][~seen[1:]], minlength=n)
    leaf = is_open & np.append(~is_open[1:], False)
    if after == lengths[-1]:
        leaf[opens[-1]] = False  # goes on in the next shard
    leaves = np.cumsum(leaf)
    text = np.append(0, sizes[turn >= shared[row]])
    saved = np.append(0, np.cumsum(members * text - np.where(seen, 0, text)))

    keys = np.full(n, None, dtype=object)
    keys[: before + 1] = _paths(digests[: lengths[0]], before)[: before + 1]
    spine = np.flatnonzero((stop == n) & (depth <= after))
    keys[spine] = _paths(digests[starts[-2]:], after)[: len(spine)]
    parent_key = np.where(parent >= 0, keys[parent], None)
    return {
        "spine": keys, "parent_spine": parent_key, "conv_id": smallest, "depth": depth,
        "parent_conv_id": np.ma.array(smallest[parent], mask=parent < 0), "n_convs": members, "n_children": children,
        "n_leaves": leaves[close] - leaves[opens] + leaf[opens], "saved_tokens": saved[stop] - saved[node],
        "ends": pa.ListArray.from_arrays(pa.array(pieces, pa.int32()), pa.array(ids, pa.int64())),
    }


def _shared_turns(one: Column, other: Column) -> Column:
    """The number of turns that two conversations have in common; null if one is missing."""
    place = F.array_position(F.zip_with(one, other, lambda a, b: a.eqNullSafe(b)), False)
    return F.when(place == 0, F.size(one)).otherwise(place - 1).cast("int")


def _sharded(lists: DataFrame) -> DataFrame:
    """Conversations in order, with their shard and the turns that it shares with its neighbours."""
    turns = lists.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    shards = max(turns // SHARD + 1, min(lists.sparkSession.sparkContext.defaultParallelism, turns // 1000 + 1))
    rows = lists.select("conv_id", F.col("turns.digest").alias("path"), F.col("turns.size").alias("sizes"))
    # Equal conversations are split by their ids, so that no group of copies fills a shard.
    ordered = reliable_checkpoint(rows.repartitionByRange(shards, "path", "conv_id").sortWithinPartitions("path", "conv_id").select(
        F.spark_partition_id().alias("shard"), "*"))
    borders = ordered.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    along = Window.orderBy("shard")
    borders = borders.select("shard", _shared_turns(F.lag("last").over(along), F.col("first")).alias("before"),
                             _shared_turns(F.col("last"), F.lead("first").over(along)).alias("after"))
    # Three numbers for each shard.
    return ordered.join(F.broadcast(borders.fillna(-1)), "shard")


def build_trie(lists: DataFrame) -> Trie:
    """The trie of all conversations (``conv_id`` bigint, unique, and ``turns`` as of :func:`turn_lists`).

    A node stands for the first ``depth`` turns of the conversations that start with them, its ``n_convs`` members; the
    smallest member is its ``conv_id``. ``parent_conv_id`` is null for the root. ``n_leaves`` counts the childless
    nodes of its subtree, itself included, and ``saved_tokens`` the characters that the subtree saves by holding each
    shared turn once. ``ends`` lists the members that have no further turn; it is null for nodes of several
    shards, whose members are in ``shared_ends`` (``conv_id``, ``depth``, ``shard``, ``ends``), ascending from shard to shard.
    Without conversations there is no root.
    """
    ship_python_code()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held).combine_chunks()
        shard, before, after = (table[c][0].as_py() for c in ("shard", "before", "after"))
        paths, sizes = table["path"].chunk(0), table["sizes"].chunk(0)
        starts = np.append(0, np.cumsum(paths.value_lengths().to_numpy(zero_copy_only=False)))
        digests = np.frombuffer(b"".join(paths.flatten().to_pylist()), dtype=np.uint64).reshape(-1, 2)
        nodes = encode_shard(table["conv_id"].to_numpy(), starts, digests, sizes.flatten().to_numpy(zero_copy_only=False).astype(np.int64),
                             before, after)
        count = len(nodes["depth"])
        types = {"spine": pa.binary(), "parent_spine": pa.binary()}
        columns = {"shard": pa.array(np.full(count, shard), pa.int32())} | {
            k: v if isinstance(v, pa.Array) else pa.array(v, types.get(k, pa.int64())) for k, v in nodes.items()}
        yield from pa.table(columns).to_batches(max_chunksize=50_000)

    parts = stored(_sharded(lists).mapInArrow(run, _NODE), "trie-shards")
    counts = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    spines = stored(parts.filter("spine is not null").groupBy("spine").agg(
        F.first("parent_spine").alias("parent_spine"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), *counts), "trie-spines")
    named = spines.select(F.col("spine").alias("parent_spine"), F.col("conv_id").alias("parent"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends"]
    whole = parts.filter("spine is null")
    below = whole.filter("parent_spine is not null").drop("shard", "spine").unionByName(
        spines.drop("spine").withColumn("ends", F.lit(None).cast("array<bigint>")), allowMissingColumns=True)
    below = below.join(named, "parent_spine", "left").withColumn("parent_conv_id", F.col("parent"))
    nodes = whole.filter("parent_spine is null").select(columns).union(below.select(columns))
    pieces = parts.filter("spine is not null and size(ends) > 0").select("spine", "shard", "ends")
    return Trie(nodes, pieces.join(spines.select("spine", "conv_id", "depth"), "spine").select("conv_id", "depth", "shard", "ends"))


def _list_digests(pieces: DataFrame) -> DataFrame:
    """SHA-256 of each node's comma-joined ends. The pieces pass one after the other, so a list of any length fits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None

        def result() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"conv_id": node[0], "depth": node[1], "digest": digest.hexdigest()}])

        for batch in batches:
            for conv_id, depth, text in zip(*(batch.column(i) for i in (0, 1, 3)), strict=True):
                here = (conv_id.as_py(), depth.as_py())
                if here == node:
                    digest.update(b"," + text.as_py().encode())
                    continue
                if node:
                    yield result()
                node, digest = here, hashlib.sha256(text.as_py().encode())
        if node:
            yield result()

    joined = pieces.select("conv_id", "depth", "shard", F.array_join("ends", ",").alias("text"))
    return joined.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "shard").mapInArrow(
        run, "conv_id bigint, depth bigint, digest string")


def with_shared_openings(lists: DataFrame, group: int = 100, most: int = 5) -> DataFrame:
    """Conversations that open alike: each takes its first few turns, up to ``most``, from the first of its ``group`` ids."""
    opening = F.pmod(F.crc32(F.col("conv_id").cast("string")), F.lit(most + 1)).cast("int")
    firsts = lists.filter(F.col("conv_id") % group == 0).select(F.col("conv_id").alias("first"), F.slice("turns", 1, most).alias("opening"))
    joined = lists.withColumn("first", F.col("conv_id") - F.col("conv_id") % group).join(firsts, "first", "left")
    taken = F.slice(F.coalesce("opening", F.slice("turns", 1, 0)), F.lit(1), opening)
    own = F.slice("turns", opening + 1, F.greatest(F.size("turns"), F.lit(1)))
    return joined.select("conv_id", F.concat(taken, own).alias("turns"))


def conversation_prefixes(spark: SparkSession, root: str) -> DataFrame:
    """Every shared or own beginning of the conversations, after they were given common openings."""
    lists = stored(with_shared_openings(stored(turn_lists(read_table(spark, root, "conversations")), "turn-lists")), "opened-lists")
    trie = build_trie(lists)
    digests = _list_digests(trie.shared_ends)
    own = F.sha2(F.array_join("ends", ","), 256)
    plain = trie.nodes.filter("ends is not null").withColumn("ends_sha256", own)
    shared = trie.nodes.filter("ends is null").join(digests, ["conv_id", "depth"], "left").withColumn(
        "ends_sha256", F.coalesce("digest", F.sha2(F.lit(""), 256))).drop("digest")
    return plain.unionByName(shared).drop("ends")
