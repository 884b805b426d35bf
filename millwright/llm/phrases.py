"""Phrases whose words belong together, mined level by level per language.

A phrase can only be frequent if the phrases inside it are (Apriori). So each level sends
the frequent phrases of the level before to all tasks as one double-array trie. A task
moves the trie states of all text positions forward at once, one word at a time. Where a
position and the one after it both end in an accepting state, their two phrases overlap to a
safe candidate one word longer. Candidates are counted per task and summed over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.llm.batches import slices, written

SLICE_BYTES = 8 << 20
#: Trie states with so many children have an area of their own.
CROWDED = 16
#: A trie holds at most so many phrases (some 100 MB); more of them are counted by a shuffle instead.
TRIE_PHRASES = 2_000_000
STOPS = ".,;:!?\n\x0b\x0c\r"
BLANKS = " \t"
NO_LANGUAGE = "und"

#: What each byte is after lower-casing A to Z, and its kind: 0 word, 1 blank, 2 end of a piece.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
KIND = np.array([2 if chr(b) in STOPS else 1 if chr(b) in BLANKS else 0 for b in range(256)], np.uint8)


class Text(NamedTuple):
    """Words in reading order, as places in ``vocabulary``; ``joined[i]``: the next word is in the same piece."""

    words: np.ndarray
    joined: np.ndarray
    vocabulary: pa.Array


def split(data: np.ndarray) -> Text:
    """The words of UTF-8 bytes that end with a stop."""
    data = LOWER[data]
    kind = KIND[data]
    inside = kind == 0
    edge = np.diff(inside, prepend=False)
    starts, ends = np.flatnonzero(edge & inside), np.flatnonzero(edge & ~inside)
    offsets = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[inside]))
    words = words.dictionary_encode()
    piece = np.cumsum(kind == 2, dtype=np.int32)[starts]
    joined = np.append(piece[1:] == piece[:-1], False)[: len(starts)]
    return Text(words.indices.to_numpy().astype(np.int64), joined, words.dictionary)


def read_texts(batches: Iterator[pa.RecordBatch], column: str, language: str) -> Iterator[tuple[str, Text]]:
    """The texts of each language, in portions of about ``SLICE_BYTES`` cut at stops."""
    for rows, texts in slices(batches, column, SLICE_BYTES):
        languages = pc.fill_null(rows.column(language).cast(pa.string()), NO_LANGUAGE)
        for name in languages.unique().to_pylist():
            own = texts.filter(pc.equal(languages, name)).cast(pa.binary()).to_pylist()
            data = np.frombuffer(b"\n".join([*own, b""]), np.uint8)
            start = 0
            while start < len(data):
                past = min(start + 2 * SLICE_BYTES, len(data))
                while not (stops := np.flatnonzero(KIND[data[start:past]] == 2)).size:
                    past = min(2 * past - start, len(data))
                yield name, split(data[start : start + stops[-1] + 1])
                start += int(stops[-1]) + 1


class Trie:
    """A double-array trie: from state s, digit x leads to ``base[s] + x`` if ``owner`` there is s.

    Symbols are written with ``digits`` bytes each, so no state has more than 256 ways on.
    """

    def __init__(self, phrases: np.ndarray, symbols: int):
        """``phrases``: different rows of symbols, all of one length; ``accepts`` has the row of a final state."""
        self.digits = max(1, -(-(symbols - 1).bit_length() // 8))
        self.base, self.owner = np.zeros(1, np.int32), np.zeros(1, np.int32)  # the root owns itself
        order = np.lexsort(phrases.T[::-1])
        phrases = phrases[order]
        states = np.zeros(len(phrases), np.int64)
        for digit in (d for symbol in phrases.T for d in self.spell(symbol)):
            new = np.ones(len(phrases), bool)
            new[1:] = (states[1:] != states[:-1]) | (digit[1:] != digit[:-1])
            states = self._grow(states[new], digit[new])[np.cumsum(new) - 1]
        self.accepts = np.full(len(self.owner), -1, np.int32)
        self.accepts[states] = order

    def spell(self, symbols: np.ndarray) -> list[np.ndarray]:
        """The digits of each symbol, the highest first; -1 for no symbol."""
        return [np.where(symbols < 0, -1, symbols >> 8 * i & 255) for i in reversed(range(self.digits))]

    def _grow(self, parent: np.ndarray, digit: np.ndarray) -> np.ndarray:
        """Finds a place for each child; children of one parent follow each other."""
        first = np.flatnonzero(np.diff(parent, prepend=-1))
        counts = np.diff(first, append=len(parent))
        crowded = np.flatnonzero(counts >= CROWDED)
        # parents of many children have an area of their own, the others share one that stays mostly empty
        start, shared = len(self.owner), 4 * int(counts[counts < CROWDED].sum()) + 256
        more = shared + 256 * len(crowded)
        self.base = np.append(self.base, np.zeros(more, np.int32))
        self.owner = np.append(self.owner, np.full(more, -1, np.int32))
        self.base[parent[first[crowded]]] = start + shared + 256 * np.arange(len(crowded))
        draw, taken = np.random.default_rng(0), np.zeros(shared, np.int32)
        for count in range(CROWDED - 1, 0, -1):
            open_ = first[counts == count]
            while len(open_):
                tried = draw.integers(0, shared - 255, len(open_))
                places = tried[:, None] + digit[open_[:, None] + np.arange(count)]
                free = (taken[places] == 0).all(1)
                # where two parents want one place, the last to write there keeps it
                names = np.arange(2, len(open_) + 2, dtype=np.int32)[:, None]
                taken[places[free]] = names[free]
                won = free & (taken[places] == names).all(1)
                taken[places[free & ~won]] = 0
                taken[places[won]] = 1
                self.base[parent[open_[won]]] = start + tried[won]
                open_ = open_[~won]
        children = self.base[parent] + digit
        self.owner[children] = parent
        return children.astype(np.int64)

    def step(self, states: np.ndarray, digits: np.ndarray) -> np.ndarray:
        """The next states; -1 where there is none, or the state or digit was already -1."""
        to = np.where((states < 0) | (digits < 0), 0, self.base[states] + digits)
        return np.where((to > 0) & (self.owner[to] == states), to, -1)

    def read(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """The states after one more symbol each."""
        for digits in self.spell(symbols):
            states = self.step(states, digits)
        return states


def count_words(docs: DataFrame, column: str = "text", language: str = "lang") -> DataFrame:
    """How often each word occurs in each language: ``lang``, ``phrase``, ``f``."""

    def run(batches):
        for name, text in read_texts(batches, column, language):
            counts = np.bincount(text.words, minlength=len(text.vocabulary))
            names = pa.array([name] * len(counts), pa.string())
            yield pa.RecordBatch.from_arrays([names, text.vocabulary, pa.array(counts)], names=["lang", "phrase", "f"])

    parts = docs.select(column, language).mapInArrow(run, "lang string, phrase string, f long")
    return parts.groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def walk(trie: Trie, language: int, text: Text, symbols: np.ndarray, steps: int) -> np.ndarray:
    """The phrase of ``steps`` words that starts at each position, by its row in the trie; -1 for none.

    ``symbols`` are those of the vocabulary.
    """
    root = trie.read(np.zeros(1, np.int64), np.array([language]))
    states = trie.read(np.repeat(root, len(symbols)), symbols)[text.words]
    symbols, inside = symbols[text.words], text.joined.copy()
    for k in range(1, steps):
        states = np.where(inside, states, -1)
        here = np.flatnonzero(states >= 0)  # so far most positions have left the trie
        states[here] = trie.read(states[here], symbols[here + k])
        inside[: len(inside) - k] &= text.joined[k:]
    return np.where(states < 0, -1, trie.accepts[states])


def count_longer(
    docs: DataFrame, known: DataFrame, size: int, least: int, column: str = "text", language: str = "lang"
) -> DataFrame:
    """Phrases of ``size`` words that occur ``least`` times, from all such phrases one word shorter."""
    if known.count() > TRIE_PHRASES:
        return count_by_shuffle(docs, size, column, language).where(F.col("f") >= least)
    rows = known.select("lang", "phrase").toArrow().combine_chunks()
    names = pa.array(rows.column("lang").to_pylist(), pa.string()).dictionary_encode()
    phrases = pc.split_pattern(pa.array(rows.column("phrase").to_pylist(), pa.string()), " ")
    words = phrases.flatten().dictionary_encode()
    # the first symbol of a phrase is its language, then come its words
    languages, vocabulary = names.dictionary.to_pylist(), words.dictionary
    coded = words.indices.to_numpy().astype(np.int64).reshape(-1, size - 1) + len(languages)
    trie = Trie(np.column_stack((names.indices.to_numpy().astype(np.int64), coded)), len(languages) + len(vocabulary))
    sent = known.sparkSession.sparkContext.broadcast((trie, languages, vocabulary, names, phrases))

    def run(batches):
        trie, languages, vocabulary, *_ = sent.value
        for name, text in read_texts(batches, column, language):
            if name in languages:
                found = pc.index_in(text.vocabulary, vocabulary)
                symbols = pc.fill_null(pc.add(found, len(languages)), -1).to_numpy().astype(np.int64)
                here = walk(trie, languages.index(name), text, symbols, size - 1)
                after = np.append(here[1:], -1)[: len(here)]
                safe = text.joined & (here >= 0) & (after >= 0)
                pairs, counts = np.unique(here[safe].astype(np.int64) << 32 | after[safe], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], names=["pair", "f"])

    def spell(batches):
        *_, names, phrases = sent.value
        for batch in batches:
            pair = batch.column("pair").to_numpy()
            start, end = phrases.take(pa.array(pair >> 32)), phrases.take(pa.array(pair & 0xFFFFFFFF))
            spelled = pc.binary_join_element_wise(pc.binary_join(start, " "), pc.list_element(end, size - 2), " ")
            lang = names.take(pa.array(pair >> 32)).cast(pa.string())
            yield pa.RecordBatch.from_arrays([lang, spelled, batch.column("f")], names=["lang", "phrase", "f"])

    found = docs.select(column, language).mapInArrow(run, "pair long, f long").groupBy("pair").agg(F.sum("f").alias("f"))
    return found.where(F.col("f") >= least).mapInArrow(spell, "lang string, phrase string, f long")


def count_by_shuffle(docs: DataFrame, size: int, column: str = "text", language: str = "lang") -> DataFrame:
    """Counts all phrases of ``size`` words, without anything sent to every task."""
    lower = F.translate(F.col(column), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    piece = F.explode(F.split(lower, f"[{STOPS}]")).alias("piece")
    words = F.filter(F.split("piece", f"[{BLANKS}]+"), lambda w: w != "")
    starts = F.sequence(F.lit(1), F.size("words") - size + 1)
    phrase = F.explode(F.transform(starts, lambda i: F.array_join(F.slice("words", i, size), " ")))
    named = F.coalesce(F.col(language).cast("string"), F.lit(NO_LANGUAGE)).alias("lang")
    pieces = docs.select(named, piece).select("lang", words.alias("words")).where(F.size("words") >= size)
    return pieces.select("lang", phrase.alias("phrase")).groupBy("lang", "phrase").agg(F.count("*").alias("f"))


def part(words: Column, first: Column | int, size: Column | int) -> Column:
    """``size`` words of a phrase from number ``first`` (from 1) on, as a phrase."""
    return F.array_join(F.slice(words, first, size), " ")


def collocations(
    docs: DataFrame, column: str = "text", language: str = "lang", least: int = 30, most_words: int = 4, top: int = 2000
) -> DataFrame:
    """The ``top`` phrases of each language whose parts occur mostly together.

    A phrase is cut in two where that scores lowest; its score, in millionths, is twice its
    count by the sum of its parts' counts. A phrase that stands in a longer one for 80% of
    its occurrences or more is left out. Returns ``lang``, ``rank``, ``phrase``, its count
    ``a``, the counts ``l`` and ``r`` of its parts, the words ``n`` of the language, ``score``.

    Null texts are empty and a null language is ``und``. Equal scores rank by count, then by
    phrase. Repeated documents count as often as they occur; an empty table gives no rows.
    """
    words = written(count_words(docs, column, language), "phrases")
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    levels = [words.where(F.col("f") >= least)]
    for size in range(2, most_words + 1):
        levels.append(written(count_longer(docs, levels[-1], size, least, column, language), "phrases"))
    known = levels[0]
    for level in levels[1:]:
        known = known.union(level)

    longer = known.select("lang", "phrase", F.col("f").alias("a"), F.split("phrase", " ").alias("words"))
    longer = longer.where(F.size("words") > 1)
    halves = (
        longer.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
        .select("lang", "phrase", "a", "k", part("words", 1, F.col("k")).alias("left"), part("words", F.col("k") + 1, F.size("words")).alias("right"))
        .join(known.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
        .join(known.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
    )
    score = F.expr("2000000 * cast(a as decimal(20, 0)) div (cast(l as decimal(20, 0)) + r)")
    scored = halves.withColumn("score", score).groupBy("lang", "phrase", "a")
    scored = scored.agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.size("words") - 1),
            lambda size: F.transform(F.sequence(F.lit(1), F.size("words") - size + 1), lambda i: part("words", i, size)),
        )
    )
    around = longer.where(F.size("words") > 2).select("lang", "a", F.explode(inner).alias("phrase"))
    around = around.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    covered = F.expr("100 * cast(around as decimal(20, 0)) >= 80 * cast(a as decimal(20, 0))")

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (
        scored.join(around, ["lang", "phrase"], "left")
        .where(~F.coalesce(covered, F.lit(False)))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= top)
        .join(F.broadcast(totals), "lang")
        .select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )
