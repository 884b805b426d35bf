"""Toxicity classifier: a support vector machine on a subsequence string kernel.

Two words are alike as far as they share ordered triples of letters, gaps allowed at a
discount, so an insult with letters put in or left out stays close to the plain one. A
text is described by how strongly its words resemble a small set of landmark words
(Nyström's approximation of the kernel), in total and for its length.
"""

from __future__ import annotations

import unicodedata
from string import ascii_letters, ascii_lowercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millwright.llm.batches import Words, schema_with, slices, split_words, with_arrays
from millwright.llm.learning import labelled_sample, log_odds, sigmoid

LANDMARKS = 64
#: A triple of letters spans six letters at most; each letter of the span discounts it.
SPAN, DISCOUNT = 6, 0.7
#: Longer words are read in overlapping windows of this many letters.
WINDOW = 16
#: Similarities up to this are those of unrelated words.
UNRELATED = 0.5
CACHED_WORDS = 400_000
#: Digits that stand for letters in disguised words.
DISGUISES = str.maketrans("013457", "oieast")
NUMBERS = bytes.maketrans(ascii_letters.encode(), bytes(range(1, 27)) * 2)
NO_LETTERS = bytes(set(range(128)) - set(ascii_letters.encode()))


def letters(word: str) -> bytes:
    """A word's letters as numbers: a to z without accents, all others from 27 to 30.

    A leading 31 marks the start of the word, so that triples tell beginnings from endings.
    """
    if not word.isascii():
        word = "".join(c for c in unicodedata.normalize("NFKD", word) if not unicodedata.combining(c))
    if not word.isalpha() and not word.isdigit():
        word = word.translate(DISGUISES)
    if word.isascii():
        return b"\x1f" + word.encode().translate(NUMBERS, NO_LETTERS)
    return bytes([31, *(ord(c) - 96 if c in ascii_lowercase else 27 + ord(c) % 4 for c in word.lower() if c.isalpha())])


def windows(spelled: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter rows padded with 0, their lengths and words, the longest first."""
    cut = [
        (w[i : i + WINDOW], k)
        for k, w in enumerate(spelled)
        for i in range(0, max(len(w) - WINDOW // 2, 1), WINDOW // 2)
    ]
    cut.sort(key=lambda x: -len(x[0]))
    sheet = np.frombuffer(b"".join(w.ljust(WINDOW, b"\0") for w, _ in cut), np.uint8).reshape(-1, WINDOW)
    return sheet.astype(np.int32), np.array([len(w) for w, _ in cut]), np.array([k for _, k in cut], int)


def triples(sheet: np.ndarray, sizes: np.ndarray):
    """For each placement of three letters: how many rows have it, their triples, its weight."""
    for first in range(WINDOW - 2):
        for last in range(first + 2, min(first + SPAN, WINDOW)):
            n = int(np.searchsorted(-sizes, -last))  # rows longer than ``last``
            if not n:
                break
            for middle in range(first + 1, last):
                yield n, (sheet[:n, first] << 10) + (sheet[:n, middle] << 5) + sheet[:n, last], DISCOUNT ** (last - first)


class Kernel:
    """Similarity of words to landmark words, from 0 (unrelated) to 1 (equal)."""

    def __init__(self, landmarks: list[str]):
        spelled = [letters(w)[:WINDOW] for w in landmarks]
        sheet, sizes, owner = windows(spelled)
        self.table = np.zeros((1 << 15, len(landmarks)), np.float32)
        for n, found, weight in triples(sheet, sizes):
            np.add.at(self.table, (found, owner[:n]), weight)
        self.table /= np.maximum(np.linalg.norm(self.table, axis=0), 1e-9)

    def __call__(self, spelled: list[bytes]) -> np.ndarray:
        sheet, sizes, owner = windows(spelled)
        total = np.zeros((len(sheet), self.table.shape[1]), np.float32)
        norm = np.full(len(sheet), 1e-9, np.float32)
        for n, found, weight in triples(sheet, sizes):
            total[:n] += weight * self.table[found]
            norm[:n] += weight**2
        out = np.zeros((len(spelled), self.table.shape[1]), np.float32)
        np.maximum.at(out, owner, total / np.sqrt(norm)[:, None])
        return np.clip((out - UNRELATED) / (1 - UNRELATED), 0, 1)


class Readings(dict):
    """Landmark similarities by a word's ``letters``; None where it resembles no landmark."""

    def __init__(self, kernel: Kernel):
        self.kernel = kernel

    def of(self, words: list[str]) -> list[np.ndarray | None]:
        spelled = [letters(w) for w in words]
        new = list({s for s in spelled if s not in self})
        if len(self) + len(new) > CACHED_WORDS:
            self.clear()
            new = list(set(spelled))
        for start in range(0, len(new), 4096):
            part = new[start : start + 4096]
            found = self.kernel(part)
            self.update((s, row if hit else None) for s, row, hit in zip(part, found, found.any(axis=1)))
        return [self[s] for s in spelled]


def spaced_words(words: Words) -> list[tuple[int, str]]:
    """Words spelled with a space after every letter: four single letters or more in a row."""
    single = np.array([len(w) < 4 and len(letters(w)) == 2 for w in words.vocabulary] or [False])[words.codes]
    edges = np.flatnonzero(np.diff(np.concatenate(([0], single, [0]))))
    rows, found = words.rows, []
    for start, end in zip(edges[::2], edges[1::2]):
        for text in np.unique(rows[start:end]) if end - start > 3 else ():
            own = words.codes[start:end][rows[start:end] == text]
            if len(own) > 3:
                found.append((int(text), "".join(words.vocabulary[c] for c in own)))
    return found


def describe(texts: pa.Array, readings: Readings) -> np.ndarray:
    """For each text and landmark the total similarity and that for a hundred words, as logarithms."""
    words = split_words(texts)
    spaced = spaced_words(words)
    known = readings.of(words.vocabulary)
    hit = np.array([k is not None for k in known] or [False])
    at = np.flatnonzero(hit[words.codes])
    total = np.zeros((len(texts), readings.kernel.table.shape[1]))
    for row, code in zip(words.rows[at], words.codes[at]):
        total[row] += known[code]
    for row, word in spaced:
        total[row] += readings.kernel([letters(word)])[0]
    share = 100 * total / np.maximum(np.diff(words.starts), 20)[:, None]
    return np.hstack([np.log1p(4 * total), np.log1p(4 * share)])


class Model(NamedTuple):
    landmarks: list[str]
    scale: np.ndarray
    weights: np.ndarray
    slope: float
    bias: float

    def scores(self, described: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * (described / self.scale) @ self.weights + self.bias)


def choose_landmarks(sample: DataFrame, target: str, count: int = LANDMARKS) -> list[str]:
    """Words that tell toxic texts of the sample best, no two of them much alike."""
    texts = sample.select(target, F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+")).alias("words"))
    ones, rows = texts.select(F.sum(target), F.count(target)).first()
    share = F.col("toxic_texts") / F.lit(max(ones or 0, 1)), F.col("clean_texts") / F.lit(max(rows - (ones or 0), 1))
    found = (
        texts.select(target, F.explode("words").alias("word"))
        .where(F.length("word") > 2)
        .groupBy("word")
        .agg(F.sum(target).alias("toxic_texts"), F.sum(1 - F.col(target)).alias("clean_texts"))
        .where("toxic_texts > 1")
        .orderBy(F.desc((share[0] - share[1]) / F.sqrt(share[0] + share[1])), "word")
        .limit(50 * count)
    )
    chosen: list[str] = []
    words = [r.word for r in found.select("word").collect()]
    if words:
        alike = Kernel(words[: 12 * count])([letters(w) for w in words[: 12 * count]])
        taken: list[int] = []
        for i in range(len(alike)):
            if len(taken) < count and not any(alike[i, j] > 0.5 for j in taken):
                taken.append(i)
        chosen = [words[i] for i in taken]
    return chosen or ["none"]


def fit(x: np.ndarray, y: np.ndarray, decay: float = 1e-3, steps: int = 1500) -> np.ndarray:
    """Weights of a linear machine under squared hinge loss; the last one is its offset."""
    x, sign = np.hstack([x, np.ones((len(x), 1))]), 2 * y - 1
    weights, before = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    step = 1 / (2 * np.linalg.norm(x, 2) ** 2 / len(x) + decay)
    for k in range(steps):
        ahead = weights + k / (k + 3) * (weights - before)
        short = np.maximum(1 - sign * (x @ ahead), 0)
        before, weights = weights, ahead - step * (decay * ahead - 2 * x.T @ (sign * short) / len(x))
    return weights


def train(docs: DataFrame, labels: DataFrame, target: str = "toxic", most: int = 4000) -> Model:
    """Fits on at most ``most`` labelled documents, balanced between the classes.

    Landmarks are chosen from the sample; only the texts' landmark similarities reach the
    driver. Without labels of both classes every text gets the classes' odds.
    """
    sample = labelled_sample(docs.select("doc_id", "text"), labels, target, most)
    landmarks = choose_landmarks(sample, target)

    def run(batches):
        readings = Readings(Kernel(landmarks))
        for batch, texts in slices(batches):
            described = describe(texts, readings)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(described), pa.list_(pa.float64())), batch.column(target).cast(pa.int32())],
                names=["described", "label"],
            )

    rows = sample.mapInArrow(run, "described array<double>, label int").toPandas()
    y, odds = rows["label"].to_numpy(), log_odds(labels, target)
    if len(set(y.tolist())) < 2:
        return Model(landmarks, np.ones(2 * len(landmarks)), np.zeros(2 * len(landmarks)), 1.0, odds)
    x = np.stack(rows["described"].to_list())
    scale = x.std(0) + 0.05
    weights = fit(x / scale, y)
    slope = 4.0  # a margin of one is then a probability of 0.98 between classes of equal size
    bias = slope * weights[-1] + odds - float(np.log(y.sum() / (len(y) - y.sum())))
    return Model(landmarks, scale, weights[:-1], slope, bias)


def score(docs: DataFrame, model: Model, into: str = "score") -> DataFrame:
    """Adds the probability that each whole text is toxic; null and empty texts have no insults.

    A column already named ``into`` is replaced; all others stay.
    """
    docs = docs.drop(into)

    def run(batches):
        readings = Readings(Kernel(model.landmarks))
        for batch, texts in slices(batches):
            yield with_arrays(batch, **{into: pa.array(model.scores(describe(texts, readings)))})

    return docs.mapInArrow(run, schema_with(docs, **{into: T.DoubleType()}))
