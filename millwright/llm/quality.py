"""Quality classifier: a factorisation machine over hashed words and text structure.

The score of a text is linear in its features plus all pairwise interactions through
low-rank factors. The interactions are summed in linear time: half of the squared sum of
the factors less the sum of their squares.
"""

from __future__ import annotations

from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from millwright.llm.batches import schema_with, slices, split_words, with_arrays
from millwright.llm.learning import labelled_sample, log_odds, sigmoid

WORD_SLOTS = 1 << 12
#: Shares of capitals, digits, spaces and symbols, then what ``structure`` adds to them.
STRUCTURE = 9


class Rows(NamedTuple):
    """Sparse feature rows: row i has indices[starts[i]:starts[i + 1]], never none."""

    indices: np.ndarray
    values: np.ndarray
    starts: np.ndarray

    def take(self, chosen: np.ndarray) -> Rows:
        sizes = np.diff(self.starts)[chosen]
        starts = np.concatenate(([0], np.cumsum(sizes)))
        at = np.repeat(self.starts[chosen] - starts[:-1], sizes) + np.arange(starts[-1])
        return Rows(self.indices[at], self.values[at], starts)


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, 4, np.uint8)
    for b in range(128):
        c = chr(b)
        kinds[b] = 0 if c.isupper() else 1 if c.isdigit() else 2 if c.isspace() else 4 if c.isalpha() else 3
    return kinds


BYTE_KINDS = _byte_kinds()


def features(texts: pa.Array) -> Rows:
    """Structure statistics and L2-normalised hashed word counts of each text."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    size = np.maximum(np.diff(offsets), 1)
    kinds = BYTE_KINDS[data]
    shares = [np.diff(np.concatenate(([0], np.cumsum(kinds == k)))[offsets]) / size for k in range(4)]

    words = split_words(texts)
    rows, count = words.rows, np.diff(words.starts)
    again = np.zeros(len(texts))
    if len(rows) > 1:
        same = (words.codes[1:] == words.codes[:-1]) & (rows[1:] == rows[:-1])
        again = np.bincount(rows[1:][same], minlength=len(texts))
    n = np.maximum(count, 1)
    distinct = np.bincount(
        np.unique(rows * (len(words.vocabulary) + 1) + words.codes) // (len(words.vocabulary) + 1), minlength=len(texts)
    )
    structure = np.stack(
        [*shares, np.log1p(count) / 10, np.minimum(size / n / 20, 2), again / n, distinct / n, np.ones(len(texts))], 1
    )

    slots = np.array([crc32(w.encode()) % WORD_SLOTS for w in words.vocabulary] or [0], np.int64)
    keys, times = np.unique(rows * WORD_SLOTS + slots[words.codes], return_counts=True)
    owner = keys // WORD_SLOTS
    values = times / np.sqrt(np.bincount(owner, times.astype(float) ** 2, len(texts)))[owner]

    starts = np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=len(texts)) + STRUCTURE)))
    indices, out = np.empty(starts[-1], np.int32), np.empty(starts[-1], np.float32)
    head = (starts[:-1, None] + np.arange(STRUCTURE)).ravel()
    tail = np.ones(starts[-1], bool)
    tail[head] = False
    indices[head], out[head] = np.tile(np.arange(STRUCTURE), len(texts)), structure.ravel()
    indices[tail], out[tail] = keys % WORD_SLOTS + STRUCTURE, values
    return Rows(indices, out, starts)


class Machine(NamedTuple):
    """Weights of a factorisation machine; ``bias`` is added to every score."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, x: Rows) -> np.ndarray:
        return self.bias + self._terms(x)[0]

    def _terms(self, x: Rows):
        scaled = self.factors[x.indices] * x.values[:, None]
        sums = np.add.reduceat(scaled, x.starts[:-1], axis=0)
        squares = np.add.reduceat((scaled**2).sum(1), x.starts[:-1])
        linear = np.add.reduceat(self.weights[x.indices] * x.values, x.starts[:-1])
        return linear + ((sums**2).sum(1) - squares) / 2, scaled, sums


def fit(
    x: Rows, y: np.ndarray, rank: int = 4, epochs: int = 30, step: float = 0.1, decay: float = 1e-3, seed: int = 7
) -> Machine:
    """Logistic loss, minibatches of 128 rows, step sizes scaled per weight (AdaGrad)."""
    width, random = STRUCTURE + WORD_SLOTS, np.random.default_rng(seed)
    machine = Machine(0.0, np.zeros(width), random.normal(0, 0.05, (width, rank)))
    seen = np.full((width, rank + 1), 1e-2)
    for _ in range(epochs):
        order = random.permutation(len(y))
        for start in range(0, len(y), 128):
            chosen = order[start : start + 128]
            rows = x.take(chosen)
            margin, scaled, sums = machine._terms(rows)
            error = np.repeat((sigmoid(margin) - y[chosen]) / len(chosen), np.diff(rows.starts)) * rows.values
            owner = np.repeat(np.arange(len(chosen)), np.diff(rows.starts))
            pull = np.column_stack([error, error[:, None] * (sums[owner] - scaled)])
            slope = np.stack([np.bincount(rows.indices, p, width) for p in pull.T], 1)
            slope[:, 0] += decay * machine.weights
            slope[:, 1:] += decay * machine.factors
            seen += slope**2
            change = step * slope / np.sqrt(seen)
            machine.weights[:] -= change[:, 0]
            machine.factors[:] -= change[:, 1:]
    return machine


def train(docs: DataFrame, labels: DataFrame, target: str = "quality", most: int = 4000) -> Machine:
    """Fits on at most ``most`` labelled documents, balanced between the classes.

    The sample's features are computed in tasks; only they reach the driver. The bias then
    restores the classes' real odds. Without labels of both classes every text gets
    those odds.
    """
    sample = labelled_sample(docs.select("doc_id", "text"), labels, target, most)
    schema = "indices array<int>, amounts array<float>, label int"

    def run(batches):
        for batch, texts in slices(batches):
            x = features(texts)
            starts = pa.array(x.starts.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.ListArray.from_arrays(starts, pa.array(x.indices)),
                    pa.ListArray.from_arrays(starts, pa.array(x.values)),
                    batch.column(target).cast(pa.int32()),
                ],
                names=["indices", "amounts", "label"],
            )

    rows = sample.mapInArrow(run, schema).toArrow()
    y = rows["label"].to_numpy()
    odds = log_odds(labels, target)
    if len(set(y.tolist())) < 2:
        width = STRUCTURE + WORD_SLOTS
        return Machine(odds, np.zeros(width), np.zeros((width, 1)))
    indices = rows["indices"].combine_chunks()
    x = Rows(
        indices.flatten().to_numpy(),
        rows["amounts"].combine_chunks().flatten().to_numpy(),
        np.concatenate(([0], np.cumsum(indices.value_lengths().to_numpy()))).astype(np.int64),
    )
    return fit(x, y)._replace(bias=odds - float(np.log(y.sum() / (len(y) - y.sum()))))


def score(docs: DataFrame, machine: Machine, into: str = "score") -> DataFrame:
    """Adds the probability that each whole text is of good quality.

    Empty and null texts are scored by the features of an empty text. A column already
    named ``into`` is replaced; all others stay.
    """
    sent = docs.sparkSession.sparkContext.broadcast(machine)  # 0.2 MB, fixed by WORD_SLOTS and rank
    docs = docs.drop(into)

    def run(batches):
        for batch, texts in slices(batches):
            yield with_arrays(batch, **{into: pa.array(sigmoid(sent.value.margins(features(texts))))})

    return docs.mapInArrow(run, schema_with(docs, **{into: T.DoubleType()}))
