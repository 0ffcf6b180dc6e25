"""Byte-level BPE encoding and decoding with numpy matrices.

Texts are cut into pieces by the vocabulary's split pattern. Pieces not met before are sorted into
length buckets, one padded matrix each, one piece per row. In each round every unfinished row merges
its leftmost pair of lowest rank; pair ranks come from a hash table, and the matrix is compacted by
one column.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from vigia.session import ship_python_code
from vigia.sources.tables import read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
_NONE = np.int64(1 << 40)


class PairTable:
    """Open-addressing hash table from a pair of token ids to the id of the merged token."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        pairs = [(ranks[t[:i]], ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t))
                 if t[:i] in ranks and t[i:] in ranks]
        table = np.array(pairs, dtype=np.int64).reshape(-1, 3)
        self.bits = max(4, int(len(table) * 4).bit_length())
        self.keys = np.full(1 << self.bits, -1, dtype=np.int64)
        self.values = np.full(1 << self.bits, _NONE, dtype=np.int64)
        self.depth = 1
        keys = table[:, 0] << 32 | table[:, 1]
        slots, left = self._slot(keys), np.arange(len(keys))
        while len(left):
            free = left[self.keys[slots[left]] == -1]
            self.keys[slots[free]] = keys[free]
            self.values[slots[free]] = table[free, 2]
            lost = self.keys[slots[left]] != keys[left]
            self.values[slots[left[~lost]]] = table[left[~lost], 2]
            left = left[lost]
            slots[left] = (slots[left] + 1) & ((1 << self.bits) - 1)
            self.depth += len(left) > 0

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged token of each pair, or a value above every id."""
        keys = left << 32 | right
        slots = self._slot(keys)
        found = self.keys[slots]
        out = np.where(found == keys, self.values[slots], _NONE)
        open_ = np.flatnonzero((found != keys) & (found != -1) & (left >= 0) & (right >= 0))
        for _ in range(self.depth):
            if not len(open_):
                break
            slots[open_] = (slots[open_] + 1) & ((1 << self.bits) - 1)
            found = self.keys[slots[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self.values[slots[open_[hit]]]
            open_ = open_[~hit & (found != -1)]
        return out


class ByteBpe:
    """Encoder and decoder for one rank table (token bytes to id)."""

    #: Pieces above this many bytes are merged one by one with a heap.
    LONG = 256
    #: Pieces remembered per worker.
    REMEMBERED = 300_000

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.pattern = regex.compile(pattern)
        self.token = {i: t for t, i in ranks.items()}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        self.pairs = PairTable(ranks)
        self.known: dict[str, tuple[int, ...]] = {}

    @classmethod
    def from_text(cls, lines: bytes, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """From the lines of a rank file: base64 token, space, rank."""
        return cls({base64.b64decode(a): int(b) for a, b in map(bytes.split, lines.splitlines())}, pattern)

    def encode(self, texts: list[str]) -> list[list[int]]:
        pieces = [self.pattern.findall(t) for t in texts]
        if len(self.known) > self.REMEMBERED:
            self.known.clear()
        new = [p for p in set(chain.from_iterable(pieces)) if p not in self.known]
        buckets: dict[int, list[tuple[str, bytes]]] = {}
        for piece in new:
            raw = piece.encode("utf-8", "surrogatepass")
            if len(raw) > self.LONG:
                self.known[piece] = tuple(self._encode_long(raw))
            else:
                buckets.setdefault((len(raw) + 3) // 4, []).append((piece, raw))
        for width, bucket in buckets.items():
            for i in range(0, len(bucket), 20_000):
                part = bucket[i:i + 20_000]
                self.known.update(zip((p for p, _ in part), self._encode_bucket([r for _, r in part], width * 4),
                                      strict=True))
        return [list(chain.from_iterable(map(self.known.__getitem__, p))) for p in pieces]

    def _encode_bucket(self, raws: list[bytes], width: int) -> list[tuple[int, ...]]:
        sizes = np.fromiter(map(len, raws), dtype=np.int64, count=len(raws))
        data = np.frombuffer(b"".join(r.ljust(width, b"\0") for r in raws), dtype=np.uint8).reshape(-1, width)
        ids = np.where(np.arange(width) < sizes[:, None], self.byte_ids[data], -1)
        done: list[tuple[int, ...]] = [()] * len(raws)
        rows = np.arange(len(raws))
        ranks = self._ranks(ids[:, :-1], ids[:, 1:])
        while len(rows):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            over = best == _NONE
            for row, left in zip(rows[over].tolist(), ids[over].tolist(), strict=True):
                done[row] = tuple(x for x in left if x >= 0)
            rows, ids, ranks, at, best = rows[~over], ids[~over], ranks[~over], at[~over], best[~over]
            if not len(rows):
                break
            n, w = ids.shape
            line = np.arange(n)
            ids[line, at] = best
            keep = np.ones((n, w), dtype=bool)
            keep[line, at + 1] = False
            ids = ids[keep].reshape(n, w - 1)
            ranks = ranks[keep[:, 1:]].reshape(n, w - 2)
            for shift in (-1, 0):
                ok = np.flatnonzero((at + shift >= 0) & (at + shift < w - 2))
                col = at[ok] + shift
                ranks[ok, col] = self._ranks(ids[ok, col], ids[ok, col + 1])
            if w == 2:
                for row, left in zip(rows.tolist(), ids[:, 0].tolist(), strict=True):
                    done[row] = (left,)
                break
        return done

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.where(right < 0, _NONE, self.pairs.merged(left.ravel(), right.ravel()).reshape(left.shape))

    def _encode_long(self, raw: bytes) -> list[int]:
        """The same merges for one very long piece, its pairs kept in a heap."""
        ids = self.byte_ids[np.frombuffer(raw, dtype=np.uint8)]
        ranks = self.pairs.merged(ids[:-1], ids[1:])
        heap = [(int(ranks[i]), int(i)) for i in np.flatnonzero(ranks < _NONE)]
        heapq.heapify(heap)
        tokens: list[int | None] = ids.tolist()
        after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        current = dict((i, r) for r, i in heap)
        while heap:
            rank, i = heapq.heappop(heap)
            if current.get(i) != rank:
                continue
            j = after[i]
            tokens[i], tokens[j], after[i] = rank, None, after[j]
            current.pop(j, None)
            if after[j] < len(tokens):
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0:
                    current.pop(a, None)
                    if b < len(tokens):
                        new = int(self.pairs.merged(np.array([tokens[a]]), np.array([tokens[b]]))[0])
                        if new < _NONE:
                            current[a] = new
                            heapq.heappush(heap, (new, a))
        return [t for t in tokens if t is not None]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.token.__getitem__, ids))


def _encoder(vocabulary: bytes) -> ByteBpe:
    """One encoder per worker process and vocabulary."""
    cache = _encoder.__dict__
    key = hashlib.md5(vocabulary).hexdigest()
    if key not in cache:
        cache.clear()
        cache[key] = ByteBpe.from_text(vocabulary)
    return cache[key]


def _chunks(batches: Iterator[pa.RecordBatch], size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of about ``size`` bytes (at least one row), so that working memory is bounded."""
    for batch in batches:
        rows = max(1, int(batch.num_rows * size / max(1, batch.nbytes)))
        for i in range(0, batch.num_rows, rows):
            yield batch.slice(i, rows)


def encode_texts(docs: DataFrame, vocabulary: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text: the id column, ``tokens``, and ``decoded``, the bytes they stand for.

    ``vocabulary`` is the content of a rank file (at most a few MB, sent with the tasks). Null texts
    are empty; every row of ``docs`` gives one row.
    """
    ship_python_code()
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _encoder(shared.value)
        for part in _chunks(batches):
            ids = bpe.encode([t or "" for t in part.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(map(bpe.decode, ids), pa.binary())],
                [id_col, "tokens", "decoded"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, tokens array<int>, decoded binary")


def token_digests(docs: DataFrame, vocabulary: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every text and return only counts and digests, to compare two runs or
    tokenizers: id, ``n_tokens``, ``ids_sha256`` (decimal ids joined by commas), ``decoded_sha256``."""
    ship_python_code()
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _encoder(shared.value)
        decimal = {i: str(i) for i in bpe.token}
        for part in _chunks(batches):
            ids = bpe.encode([t or "" for t in part.column(1).to_pylist()])
            digest = [hashlib.sha256(",".join(map(decimal.__getitem__, x)).encode()).hexdigest() for x in ids]
            back = [hashlib.sha256(bpe.decode(x)).hexdigest() for x in ids]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(map(len, ids), pa.int64()), pa.array(digest, pa.string()),
                 pa.array(back, pa.string())], [id_col, "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> bytes:
    """A rank file from ``folder`` (by default the folder in the environment variable TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document."""
    return token_digests(read_table(spark, root, "documents"), read_vocabulary())
