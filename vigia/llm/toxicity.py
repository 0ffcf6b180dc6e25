"""Toxicity scores from a small recurrent network.

Every word is read both as a word and as its character runs, so that unseen inflections of an insult
are recognised. A bidirectional gated recurrent network with attention pooling scores all overlapping
windows of a text; the text's score is that of its worst window, calibrated to a probability. Training
is plain numpy on a bounded sample of labelled texts; scoring runs where the data are.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.llm.shared import numbered
from vigia.session import ship_python_code
from vigia.sources.tables import read_table

#: Words in a window, and words from one window to the next: half a window, so that some window holds most of any short passage.
WINDOW, STEP = 32, 16
WORD_ROWS, RUN_ROWS, DIM, HIDDEN = 1 << 16, 1 << 15, 6, 8
#: Labelled texts of each class used for training, and the longest one in characters.
SAMPLE, SAMPLE_CHARS = 2500, 20_000
_WORDS = re.compile(r"\w+")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


@dataclass
class Batch:
    """Distinct words of some texts, as word rows and character-run rows, and the texts as word numbers."""

    words: np.ndarray
    runs: np.ndarray
    run_start: np.ndarray
    flat: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: list[str | None]) -> Batch:
        number: dict[str, int] = defaultdict(count().__next__)
        flat: list[int] = []
        sizes = np.zeros(len(texts), dtype=np.int64)
        for i, text in enumerate(texts):
            found = _WORDS.findall((text or "").lower())
            sizes[i] = len(found)
            flat += map(number.__getitem__, found)
        raw = [w.encode("utf-8", "replace") for w in number] or [b"?"]
        words = np.fromiter((zlib.crc32(w) % WORD_ROWS for w in raw), dtype=np.int64, count=len(raw))
        # four-byte runs of "^word$$"; the three runs that cross into the next word are left out
        data = np.frombuffer(b"".join(b"^" + w + b"$$" for w in raw) + b"$$$", dtype=np.uint8).astype(np.uint32)
        lengths = np.fromiter(map(len, raw), dtype=np.int64, count=len(raw))
        begin = np.concatenate(([0], np.cumsum(lengths + 3)))[:-1]
        inside = np.ones(len(data) - 3, dtype=bool)
        for k in (1, 2, 3):
            inside[begin + lengths + 3 - k] = False
        mixed = ((data[:-3] * 31 + data[1:-2]) * 1009 + data[2:-1]) * 65599 + data[3:]
        runs = (mixed * np.uint32(2654435761) >> np.uint32(17)).astype(np.int64)[inside]
        return cls(words, runs, np.concatenate(([0], np.cumsum(lengths)))[:-1], np.array(flat, dtype=np.int64), sizes)

    def windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word numbers of all windows (-1 pads the last), their texts, and each text's first window."""
        number = np.maximum(1, -(-(self.sizes - (WINDOW - STEP)) // STEP))
        first = np.concatenate(([0], np.cumsum(number)))[:-1]
        owner = np.repeat(np.arange(len(self.sizes)), number)
        offset = np.concatenate(([0], np.cumsum(self.sizes)))[:-1]
        start = offset[owner] + (np.arange(len(owner)) - first[owner]) * STEP
        end = (offset + self.sizes)[owner]
        padded = np.append(self.flat, -1)
        found = np.empty((len(owner), WINDOW), dtype=np.int32)
        for i in range(0, len(owner), 4096):  # the places of all windows at once would take many times the room of the texts
            at = start[i:i + 4096, None] + np.arange(WINDOW)
            found[i:i + 4096] = np.where(at < end[i:i + 4096, None], padded[np.minimum(at, len(self.flat))], -1)
        return found, owner, first


@dataclass
class Network:
    """Weights by name; ``scale`` and ``shift`` turn the worst window's value into log odds."""

    w: dict[str, np.ndarray] = field(default_factory=dict)
    scale: float = 1.0
    shift: float = 0.0

    @classmethod
    def initial(cls, seed: int = 7) -> Network:
        rng = np.random.default_rng(seed)
        draw = lambda *shape, s=0.3: rng.normal(0, s, shape).astype(np.float32)
        w = {"words": draw(WORD_ROWS, DIM, s=0.02), "runs": draw(RUN_ROWS, DIM, s=0.02), "out": np.zeros(1, np.float32)}
        for way in "fb":
            w |= {f"in_{way}": draw(2 * DIM, 3 * HIDDEN), f"rec_{way}": draw(HIDDEN, 3 * HIDDEN),
                  f"bias_{way}": np.zeros(3 * HIDDEN, np.float32), f"read_{way}": draw(HIDDEN, 2)}
        return cls(w)

    def inputs(self, b: Batch) -> np.ndarray:
        counts = np.diff(np.append(b.run_start, len(b.runs)))[:, None]
        runs = np.add.reduceat(self.w["runs"][b.runs], b.run_start, axis=0) / counts
        return np.concatenate([self.w["words"][b.words], runs], axis=1).astype(np.float32)

    def windows(self, x: np.ndarray, at: np.ndarray, keep: list | None = None) -> np.ndarray:
        """The value of each window; ``keep`` collects what training needs."""
        real = (at >= 0).astype(np.float32)
        read = np.zeros((*at.shape, 2), np.float32)
        for way, order in (("f", range(WINDOW)), ("b", range(WINDOW - 1, -1, -1))):
            gates = np.concatenate([x @ self.w[f"in_{way}"] + self.w[f"bias_{way}"],
                                    np.zeros((1, 3 * HIDDEN), np.float32)])
            h = np.zeros((len(at), HIDDEN), np.float32)
            for t in order:
                g, r = gates[at[:, t]], h @ self.w[f"rec_{way}"]
                zr = _sigmoid(g[:, :2 * HIDDEN] + r[:, :2 * HIDDEN])
                z, reset = zr[:, :HIDDEN], zr[:, HIDDEN:]
                new = np.tanh(g[:, 2 * HIDDEN:] + reset * r[:, 2 * HIDDEN:])
                before, h = h, (new + z * (h - new)) * real[:, t:t + 1]
                read[:, t] += h @ self.w[f"read_{way}"]
                if keep is not None:
                    keep.append((way, t, before, z, reset, new, r[:, 2 * HIDDEN:], h))
        weight = np.exp(read[:, :, 0] - read[:, :, 0].max(axis=1, keepdims=True)) * real
        weight /= np.maximum(weight.sum(axis=1, keepdims=True), 1e-9)
        value = (weight * read[:, :, 1]).sum(axis=1)
        if keep is not None:
            keep.append((real, weight, read, value))
        return value + self.w["out"][0]

    def gradient(self, b: Batch, at: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss over the windows ``at``."""
        keep: list = []
        x = self.inputs(b)
        error = ((_sigmoid(self.windows(x, at, keep)) - labels) / len(at)).astype(np.float32)
        real, weight, read, value = keep.pop()
        d = {k: np.zeros_like(v) for k, v in self.w.items()}
        d["out"][0] = error.sum()
        d_read = np.stack([weight * (read[:, :, 1] - value[:, None]), weight], axis=2) * error[:, None, None]
        d_x, d_h, last = np.zeros_like(x), None, ""
        for way, t, before, z, reset, new, r_new, h in reversed(keep):
            if way != last:
                d_h, last = np.zeros_like(h), way
                d_gates = np.zeros((len(x) + 1, 3 * HIDDEN), np.float32)
            d[f"read_{way}"] += h.T @ d_read[:, t]
            d_h = (d_h + d_read[:, t] @ self.w[f"read_{way}"].T) * real[:, t:t + 1]
            d_new = d_h * (1 - z) * (1 - new * new)
            d_z = d_h * (before - new) * z * (1 - z)
            d_reset = d_new * r_new * reset * (1 - reset)
            outer = np.concatenate([d_z, d_reset, d_new], axis=1)
            inner = np.concatenate([d_z, d_reset, d_new * reset], axis=1)
            np.add.at(d_gates, at[:, t], outer)
            d[f"rec_{way}"] += before.T @ inner
            d_h = d_h * z + inner @ self.w[f"rec_{way}"].T
            if t == (0 if way == "f" else WINDOW - 1):
                own = d_gates[:-1]
                d[f"in_{way}"], d[f"bias_{way}"] = x.T @ own, own.sum(axis=0)
                d_x += own @ self.w[f"in_{way}"].T
        np.add.at(d["words"], b.words, d_x[:, :DIM])
        counts = np.diff(np.append(b.run_start, len(b.runs)))
        np.add.at(d["runs"], b.runs, np.repeat(d_x[:, DIM:] / counts[:, None], counts, axis=0))
        return d

    def values(self, b: Batch) -> np.ndarray:
        """The worst window's value of each whole text."""
        at, _, first = b.windows()
        x = self.inputs(b)
        parts = [self.windows(x, at[i:i + 16_384]) for i in range(0, len(at), 16_384)]
        return np.maximum.reduceat(np.concatenate(parts), first) if len(first) else np.zeros(0)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is toxic."""
        return _sigmoid(self.scale * self.values(Batch.of(texts)).astype(np.float64) + self.shift)


def _priors(texts: list[str], labels: np.ndarray) -> dict[str, np.ndarray]:
    """Half the log odds of each word and character run of being in a toxic text, over those of any text."""
    toxic, seen = ({"words": np.zeros(WORD_ROWS), "runs": np.zeros(RUN_ROWS)} for _ in range(2))
    for text, label in zip(texts, labels, strict=True):
        b = Batch.of([text])
        for k, rows in (("words", b.words), ("runs", b.runs)):
            rows = np.unique(rows)
            seen[k][rows] += 1
            toxic[k][rows] += label
    p = np.clip(labels.mean(), 0.01, 0.99)
    share = {k: (toxic[k] + 10 * p) / (seen[k] + 10) for k in toxic}
    return {k: 0.5 * (np.log(s / np.maximum(1 - s, 1e-3)) - np.log(p / (1 - p))).astype(np.float32) for k, s in share.items()}


def _calibrate(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Scale and shift of a logistic fit of the labels, held near one and zero; Newton steps are halved
    until the loss falls."""
    x = np.stack([values, np.ones_like(values)], axis=1)
    w, rest = np.array([1.0, 0.0]), np.array([1.0, 0.0])

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return float((np.logaddexp(0, z) - labels * z).sum() + ((w - rest) ** 2).sum() / 2)

    for _ in range(30):
        p = _sigmoid(x @ w)
        slope = x.T @ (p - labels) + w - rest
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(2), slope)
        while loss(w - step) > loss(w) and np.abs(step).max() > 1e-6:
            step /= 2
        w = w - step
    return float(w[0]), float(w[1])


def train(texts: list[str], labels: np.ndarray, steps: int = 320, rate: float = 0.01, decay: float = 1e-4, seed: int = 7) -> Network:
    """Fit the network: one half of the texts sets the inputs' priors, the other half trains the weights
    on each text's most suspicious window and random clean ones, then calibrates whole-text scores. At the
    end all texts set the priors.

    With no text, or a single class, every score is the share of toxic labels (0.5 without labels)."""
    net, rng = Network.initial(seed), np.random.default_rng(seed)
    labels = np.asarray(labels, dtype=np.float32)
    if len(labels) < 8 or labels.min() == labels.max():
        share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
        net.scale, net.shift = 0.0, float(np.log(share / (1 - share)))
        return net
    order = rng.permutation(len(texts))
    half = len(order) // 2
    priors = _priors([texts[i] for i in order[:half]], labels[order[:half]])
    for k, prior in priors.items():
        net.w[k][:, 0] = prior
    target = labels[order[half:]]
    b = Batch.of([texts[i] for i in order[half:]])
    at, owner, first = b.windows()
    x = net.inputs(b)
    prior = np.append(np.maximum(x[:, 0], 2 * x[:, DIM]), 0)[at].max(axis=1)
    ranked = np.lexsort((-prior, owner))
    worst = ranked[first]
    spare = np.flatnonzero(target[owner] == 0)
    chosen = np.concatenate([worst, rng.choice(spare, min(len(spare), 3 * len(worst)), replace=False)])
    # One harmless word over and over is harmless too.
    harmless = np.setdiff1d(at[spare], np.append(at[target[owner] == 1], -1))
    dull = np.repeat(rng.choice(harmless, (len(worst), 1)) if len(harmless) else np.zeros((0, 1), np.int64), WINDOW, axis=1)
    at = np.concatenate([at[chosen], dull.reshape(-1, WINDOW)])
    wanted = np.concatenate([target[owner[chosen]], np.zeros(len(at) - len(chosen), np.float32)])
    start = {k: net.w[k].copy() for k in priors}
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in net.w.items()}
    batches = max(1, len(at) // 128)
    for epoch in range(-(-steps // batches)):
        for step, part in enumerate(np.array_split(rng.permutation(len(at)), batches), epoch * batches + 1):
            used, inverse = np.unique(at[part], return_inverse=True)
            inverse = inverse.reshape(at[part].shape)
            pad = used[0] == -1
            words = used[1:] if pad else used
            ends = np.append(b.run_start, len(b.runs))
            counts = ends[words + 1] - ends[words]
            begin = np.concatenate(([0], np.cumsum(counts)))[:-1]
            runs = b.runs[np.repeat(ends[words] - begin, counts) + np.arange(counts.sum())]
            small = Batch(b.words[words], runs, begin, b.flat, b.sizes)
            for k, g in net.gradient(small, inverse - pad, wanted[part]).items():
                m, v = moments[k]
                g += decay * net.w[k] if k not in priors else decay * (net.w[k] - start[k])
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                net.w[k] -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)
    net.scale, net.shift = _calibrate(net.values(b).astype(np.float64), target)
    for k, prior in _priors(texts, labels).items():
        net.w[k][:, 0] += prior - priors[k]
    return net


def held_out(id_col: str) -> Column:
    """Rows whose labels are kept for testing: a fifth, by a checksum of the id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def train_on(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             label_col: str = "toxic") -> Network:
    """Train on at most :data:`SAMPLE` labelled texts of each class, drawn by a hash of the id from
    those that are not held out and not longer than :data:`SAMPLE_CHARS`."""
    known = labels.filter(~held_out(id_col) & F.col(label_col).isin(0, 1)).select(
        id_col, F.col(label_col).alias("_label"))
    usable = docs.filter(F.length(text_col) <= SAMPLE_CHARS).select(id_col, F.col(text_col).alias("_text"))
    texts: list[str] = []
    classes: list[int] = []
    # The ids are drawn first, so that only the sample's texts move.
    drawn = [known.filter(F.col("_label") == label).orderBy(F.xxhash64(id_col), id_col).limit(SAMPLE)
             for label in (0, 1)]
    for row in usable.join(F.broadcast(drawn[0].union(drawn[1])), id_col).orderBy(
            F.xxhash64(id_col), "_text").select("_text", "_label").collect():
        texts.append(row[0])
        classes.append(row[1])
    return train(texts, np.array(classes))


def score_toxicity(docs: DataFrame, network: Network, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` (0 to 1) for every row; null and empty texts get the score of no words."""
    ship_python_code()
    # Plain arrays: a broadcast object of this package could only be read where the package is installed.
    shared = docs.sparkSession.sparkContext.broadcast((network.w, network.scale, network.shift))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Network(*shared.value)
        for batch in batches:
            rows = max(1, int(batch.num_rows * (4 << 20) / max(1, batch.nbytes)))
            for i in range(0, batch.num_rows, rows):
                part = batch.slice(i, rows)
                scores = held.scores(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores)], [id_col, "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, score double")


def without_toxic(docs: DataFrame, network: Network, limit: float = 0.5,
                  text_col: str = "text") -> DataFrame:
    """``docs`` without those that score more than ``limit``. Each row is judged by its own text, whatever its id.

    A network that has seen no labels gives every text one half, and so drops none by default.
    """
    rows = numbered(docs, "rows-to-judge")
    toxic = score_toxicity(rows.select("row", F.col("doc")[text_col].alias("text")), network, "row", "text").filter(F.col("score") > limit)
    return rows.join(toxic, "row", "left_anti").select("doc.*")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones."""
    docs = read_table(spark, root, "documents")
    scored = score_toxicity(docs, train_on(docs, read_table(spark, root, "labels")))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
