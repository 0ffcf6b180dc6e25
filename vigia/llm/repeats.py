"""Remove long passages that repeat across documents, keeping the first document's copy.

Suffix automata of reference shards find the passages. The corpus is its own reference and too large for
one automaton, so text is first cut into short overlapping blocks by a rule that depends on content
alone: of each window of consecutive words, the run of K words with the smallest hash is its anchor, and
neighbouring windows with one anchor form a block. Equal windows have equal anchors wherever they stand, so
a shard needs only blocks of its own anchors. Each shard streams its blocks in document order through
the automaton of the earlier ones and reads off, word by word, the longest match so far and the first
document that holds it; windows matched in full in an earlier document are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.llm.shared import starts, stored
from vigia.operators.sequence import with_position
from vigia.session import ship_python_code
from vigia.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
K = 16
#: Words in one automaton (a few hundred bytes each), and how many different blocks of one anchor it takes.
SHARD_WORDS, CROWD = 150_000, 1000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_PLACE_BITS = np.uint64(28)


class WordHashes(dict):
    """The hash of each word, computed once."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate(([np.uint64(1)], np.full(n, base))))


def cut_blocks(texts: list[bytes], window: int, known: WordHashes) -> tuple[np.ndarray, ...]:
    """Blocks of several texts: text number, anchor, digest of the block's words, first word and windows."""
    split = [t.split() for t in texts]
    sizes = np.fromiter(map(len, split), dtype=np.int64, count=len(split))
    hashes = np.fromiter((known[w] for words in split for w in words), dtype=np.uint64, count=int(sizes.sum()))
    ends = np.cumsum(sizes)
    text = np.repeat(np.arange(len(split)), np.maximum(sizes - window + 1, 0))
    if not len(text):
        return (np.zeros(0, np.int64),) * 5
    first = ends - sizes
    before = np.cumsum(np.maximum(sizes - window + 1, 0)) - np.maximum(sizes - window + 1, 0)
    window_at = np.arange(len(text)) - before[text] + first[text]
    # A polynomial over the word hashes gives the digest of any run of words from two prefix sums.
    n = len(hashes)
    sums = np.concatenate(([np.uint64(0)], np.cumsum(hashes * _powers(_BASE, n - 1))))
    back = _powers(_INVERSE, n)
    runs = (sums[K:] - sums[:-K]) * back[:n - K + 1]
    order = (runs ^ (runs >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    least = (order >> _PLACE_BITS << _PLACE_BITS) | (np.arange(len(runs), dtype=np.uint64))
    width, reach = window - K + 1, 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:len(least) - step], least[step:])
        reach += step
    anchor_at = (least[window_at] & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    new = np.ones(len(text), dtype=bool)
    new[1:] = (anchor_at[1:] != anchor_at[:-1]) | (text[1:] != text[:-1])
    head = np.flatnonzero(new)
    count = np.diff(np.append(head, len(text)))
    start = window_at[head]
    digest = (sums[start + count + window - 1] - sums[start]) * back[start]
    return text[head], runs[anchor_at[head]].view(np.int64), digest.view(np.int64), start - first[text[head]], count


class Automaton:
    """Suffix automaton over word numbers; each state remembers the first document it was met in."""

    def __init__(self) -> None:
        self.after: list[dict[int, int]] = [{}]
        self.link, self.length, self.first = [-1], [0], [-1]

    def _state(self, length: int, after: dict[int, int], link: int, first: int) -> int:
        self.after.append(after)
        self.link.append(link)
        self.length.append(length)
        self.first.append(first)
        return len(self.link) - 1

    def _fork(self, state: int, word: int, target: int) -> int:
        """The target of ``word`` from ``state``, split off if it also ends longer texts."""
        if self.length[target] == self.length[state] + 1:
            return target
        twin = self._state(self.length[state] + 1, dict(self.after[target]), self.link[target], self.first[target])
        self.link[target] = twin
        while state >= 0 and self.after[state].get(word) == target:
            self.after[state][word] = twin
            state = self.link[state]
        return twin

    def add(self, words: list[int], document: int) -> None:
        """Add a text. Documents must come in ascending order."""
        state = 0
        for word in words:
            if word in self.after[state]:
                state = self._fork(state, word, self.after[state][word])
                continue
            new, at = self._state(self.length[state] + 1, {}, 0, document), state
            while at >= 0 and word not in self.after[at]:
                self.after[at][word] = new
                at = self.link[at]
            if at >= 0:
                self.link[new] = self._fork(at, word, self.after[at][word])
            state = new

    def owners(self, words: list[int], window: int) -> list[int]:
        """For each window of the text the first document that holds it, or -1."""
        after, link, length, first = self.after, self.link, self.length, self.first
        state, matched, out = 0, 0, []
        for word in words:
            while state and word not in after[state]:
                state = link[state]
                matched = length[state]
            if word in after[state]:
                state = after[state][word]
                matched += 1
            if matched >= window:
                matched = window
                while length[link[state]] >= window:
                    state = link[state]
            out.append(first[state] if matched == window else -1)
        return out[window - 1:]


def match_shard(blocks: list[tuple[int, str]], window: int) -> list[list[int]]:
    """For each (document, text) in document order, the windows that an earlier document holds."""
    automaton, number, out = Automaton(), {}, []
    for document, text in blocks:
        words = [number.setdefault(w, len(number)) for w in text.split(" ")]
        owners = automaton.owners(words, window)
        out.append([i for i, owner in enumerate(owners) if -1 < owner < document])
        if -1 in owners:
            automaton.add(words, document)
    return out


def _blocks(docs: DataFrame, window: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            rows = max(1, int(batch.num_rows * (4 << 20) / max(1, batch.nbytes)))
            for i in range(0, batch.num_rows, rows):
                part = batch.slice(i, rows)
                if len(known) > 500_000:
                    known.clear()
                texts = [t or b"" for t in pc.cast(part.column(1), pa.binary()).to_pylist()]
                text, anchor, digest, start, count = cut_blocks(texts, window, known)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(text)), pa.array(anchor), pa.array(digest),
                     pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32))],
                    ["id", "anchor", "digest", "start", "n"])

    return docs.mapInArrow(run, "id long, anchor long, digest long, start int, n int")


def repeated_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """``id`` and ``spans``, the (start, end) word positions to remove, of each document of ``docs``
    (``id``, ``text``) that repeats an earlier one for at least ``window`` words."""
    ship_python_code()
    blocks = stored(_blocks(docs, window), "blocks")
    # Keys found by an aggregation are stored before they are joined, so that a join can split a hot key.
    shared = stored(blocks.groupBy("anchor").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter(
        "low < high").select("anchor"), "shared-anchors")
    shared = stored(blocks.join(shared, "anchor"), "shared-blocks")
    # Copies of a block follow from its first document, so each different block is matched once.
    distinct = stored(shared.groupBy("anchor", "digest").agg(F.min(F.struct("id", "start", "n")).alias("b")), "distinct-blocks")
    crowded = stored(distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("size")).filter(F.col("size") > CROWD).select(
        "anchor", F.lit(True).alias("crowded")), "crowded-anchors")
    wanted = distinct.join(crowded, "anchor", "left").select("anchor", "digest", "b.*", "crowded").groupBy("id").agg(
        F.collect_list(F.struct("anchor", "digest", "start", "n", "crowded")).alias("blocks"))
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    texts = docs.join(wanted, "id").select("id", "blocks", F.explode(F.array(words)).alias("words")).select(
        "id", F.inline(F.transform("blocks", lambda b: F.struct(
            b["anchor"].alias("anchor"), b["digest"].alias("digest"), b["crowded"].alias("crowded"),
            F.array_join(F.slice("words", b["start"] + 1, b["n"] + window - 1), " ").alias("text")))))
    texts = stored(texts, "block-texts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)) if (batches := [b for b in batches if b.num_rows]) else None
        if table is not None:
            table = table.sort_by([("id", "ascending"), ("digest", "ascending")])
            hits = match_shard(list(zip(table["id"].to_pylist(), table["text"].to_pylist(), strict=True)), window)
            table = table.select(["id", "anchor", "digest"]).append_column("hits", pa.array(hits, pa.list_(pa.int32())))
            yield from table.to_batches()

    size = texts.filter("crowded is null").agg(F.sum(F.length("text"))).first()[0] or 0
    matched = texts.filter("crowded is null").select("id", "anchor", "digest", "text").repartition(
        int(size / 6 / SHARD_WORDS) + 1, "anchor").mapInArrow(run, "id long, anchor long, digest long, hits array<int>")
    # An anchor in very many different surroundings would fill a shard: its windows are compared by digest.
    parts = F.split("text", " ")
    single = texts.filter("crowded").select("id", "anchor", "digest", F.posexplode(F.transform(
        starts(F.size(parts) - window + 1), lambda i: F.sha2(F.array_join(F.slice(parts, i + 1, window), " "), 256))).alias(
        "at", "words"))
    early = single.groupBy("words").agg(F.min("id").alias("owner"))
    alone = single.join(early, "words").groupBy("id", "anchor", "digest").agg(
        F.collect_list(F.when(F.col("owner") < F.col("id"), F.col("at"))).alias("hits"))
    results = matched.union(alone).withColumnRenamed("id", "owner")

    whole = F.array(F.struct(F.col("start").alias("start"), (F.col("start") + F.col("n") + window - 1).alias("end")))
    own = F.transform("hits", lambda i: F.struct((F.col("start") + i).alias("start"), (F.col("start") + i + window).alias("end")))
    spans = shared.join(results, ["anchor", "digest"]).select(
        "id", F.explode(F.when(F.col("id") > F.col("owner"), whole).otherwise(own)).alias("span"))
    return spans.groupBy("id").agg(F.collect_list("span").alias("spans"))


def remove_repeats(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents without passages of ``window`` or more words that an earlier document holds.

    Returns the id, ``n_words``, ``n_removed`` and the text with its remaining words joined by single spaces.
    Words are separated by ASCII white space; earlier means a smaller (whole-number) id. Null texts have no
    words. Every row is returned: rows that share an id come in the order of their texts, rows without an id last.
    """
    ship_python_code()
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    if not docs.groupBy("id").count().filter("count > 1 or id is null").isEmpty():
        placed = stored(with_position(docs.withColumnRenamed("id", "own"), [F.asc_nulls_last("own"), F.col("text")], "id"), "placed-documents")
        kept = remove_repeats(placed.select("id", "text"), window, "id", "text")
        return placed.select("id", "own").join(kept, "id").select(F.col("own").alias(id_col), "n_words", "n_removed", F.col("text").alias(text_col))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, texts = [], [], []
            for text, spans in zip(pc.cast(batch.column(1), pa.binary()).to_pylist(), batch.column(2).to_pylist(), strict=True):
                words = (text or b"").split()
                sizes.append(len(words))
                kept, end, gone = [], 0, 0
                for span in sorted((s["start"], s["end"]) for s in spans or ()):
                    kept += words[end:span[0]]
                    gone += max(0, span[1] - max(end, span[0]))
                    end = max(end, span[1])
                removed.append(gone)
                texts.append(b" ".join(kept + words[end:]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                [id_col, "n_words", "n_removed", text_col])

    return docs.join(repeated_spans(docs, window), "id", "left").select("id", "text", "spans").mapInArrow(
        run, f"`{id_col}` long, n_words long, n_removed long, `{text_col}` string")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of what is left."""
    return remove_repeats(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
