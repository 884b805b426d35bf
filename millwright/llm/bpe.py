"""Byte-level BPE encoding and decoding as streaming transducers.

A text is cut where no split of the tokenizer can cross, and each piece is merged on its
own. Merges of a long piece run in a window: a token is emitted once at least
``lookahead`` bytes follow it, after which no later byte can change it. Decoding feeds
token bytes through an incremental UTF-8 state machine.
"""

from __future__ import annotations

import codecs
import json
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from millwright.llm.batches import schema_with, slices, with_arrays

PIECE = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Before white space that follows other text, every piece ends.
CUT = regex.compile(r"\P{White_Space}(?=\p{White_Space})")
BLOCK_CHARS = 1 << 16
CACHED_PIECES = 400_000
DECODE_TOKENS = 1 << 15


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file.

    Visible Latin-1 characters stand for themselves; the other bytes take the letters
    from code point 256 on, in order.
    """
    visible = {b for b in range(256) if chr(b).isprintable() and chr(b) != " "}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def sufficient_lookahead(merges: list[tuple[int, int, int]], sizes: list[int]) -> int:
    """Bytes after a token that decide whether it stays, for any text.

    ``merges`` holds (left, right, merged) in rank order. A merge of two tokens fails
    only if an earlier-ranked one takes the end of either away first, so what a merge can
    depend on follows from the merges before it.
    """
    reach = [0] * len(sizes)  # by left token: the furthest byte that one of its merges depends on
    last: dict[int, int] = {}

    def ahead(token: int | None) -> int:
        most = 0
        while token is not None:
            most = max(most, reach[token])
            token = last.get(token)
        return most

    for left, right, merged in merges:
        reach[left] = max(ahead(left), sizes[right] + ahead(right))
        last[merged] = right
    return max(reach, default=0)


class Pieces(dict):
    """Token ids by piece; a piece not met before is encoded."""

    def __init__(self, bpe: BytePairs):
        self.bpe = bpe

    def __missing__(self, piece: str) -> list[int]:
        ids = [i for run in self.bpe.stable_tokens(piece.encode()) for i in run]
        if len(piece) <= 40:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids


class BytePairs:
    """A byte-level BPE vocabulary with merges in rank order, from a tokenizer file's text."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        vocabulary = parsed["model"]["vocab"]
        letters = byte_letters()
        added = {t["content"]: t["id"] for t in parsed.get("added_tokens", [])}
        self.bytes = [b""] * (max([*vocabulary.values(), *added.values()]) + 1)
        for word, i in vocabulary.items():
            self.bytes[i] = bytes(letters[c] for c in word)
        for word, i in added.items():
            self.bytes[i] = word.encode()
        self.first = [vocabulary[c] for c in sorted(letters, key=letters.get)]
        pairs = [p if isinstance(p, list) else p.split(" ") for p in parsed["model"]["merges"]]
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self.rank = {(a, b): rank for rank, (a, b, _) in enumerate(merges)}
        self.merged = [merged for _, _, merged in merges]
        self.lookahead = sufficient_lookahead(merges, [len(b) for b in self.bytes])
        self.added = added
        self.special = regex.compile("(" + "|".join(map(regex.escape, added)) + ")") if added else None
        self.pieces = Pieces(self)

    def merge(self, data: bytes) -> list[int]:
        """Tokens of ``data`` on its own: the leftmost pair of the lowest rank merges first."""
        ids = [self.first[b] for b in data]
        rank, none = self.rank.get, len(self.merged)
        ranks = [rank(p, none) for p in zip(ids, ids[1:])]
        while ranks and (lowest := min(ranks)) < none:
            i = ranks.index(lowest)
            ids[i : i + 2] = [self.merged[lowest]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((ids[i - 1], ids[i]), none)
            if i < len(ranks):
                ranks[i] = rank((ids[i], ids[i + 1]), none)
        return ids

    def stable_tokens(self, data: bytes) -> Iterator[list[int]]:
        """Runs of final tokens, read through a window of constant size."""
        start, window = 0, max(1024, 4 * self.lookahead)
        while len(data) - start > window:
            ids, end = [], start
            for i in self.merge(data[start : start + window]):
                if end + len(self.bytes[i]) > start + window - self.lookahead:
                    break
                ids.append(i)
                end += len(self.bytes[i])
            yield ids
            start = end
        yield self.merge(data[start:])

    def encode(self, text: str) -> Iterator[list[int]]:
        """Token ids of a text, piece by piece."""
        for part in self.special.split(text) if self.special else [text]:
            if part in self.added:
                yield [self.added[part]]
                continue
            start = 0
            while start < len(part):
                cut = CUT.search(part, start + BLOCK_CHARS)
                end = cut.end() if cut else len(part)
                yield from map(self.pieces.__getitem__, PIECE.findall(part[start:end]))
                start = end

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are not UTF-8 become replacement characters."""
        machine, out = codecs.getincrementaldecoder("utf-8")("replace"), []
        for start in range(0, len(ids), DECODE_TOKENS):
            run = ids[start : start + DECODE_TOKENS].tolist()
            out.append(machine.decode(b"".join(map(self.bytes.__getitem__, run))))
        return "".join([*out, machine.decode(b"", final=True)])


def read_tokenizer(spark: SparkSession, path: str):
    """A tokenizer file (a few MB), read once on the driver and sent to every executor."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


_loaded: dict[int, BytePairs] = {}


def _vocabulary(sent) -> BytePairs:
    key = hash(sent.value)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = BytePairs(sent.value)
    return _loaded[key]


def encode_texts(df: DataFrame, tokenizer_path: str, column: str = "text", into: str = "token_ids") -> DataFrame:
    """Adds the token ids of each whole text; all other columns and rows stay as they are.

    A null or empty text has no tokens. A column already named ``into`` is replaced.
    """
    sent = read_tokenizer(df.sparkSession, tokenizer_path)
    df = df.drop(into)

    def run(batches):
        bpe = _vocabulary(sent)
        for batch, texts in slices(batches, column):
            each = [np.fromiter(chain.from_iterable(bpe.encode(t)), np.int32) for t in texts.to_pylist()]
            offsets = np.concatenate(([0], np.cumsum([len(ids) for ids in each]))).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(each)))
            yield with_arrays(batch, **{into: ids})

    return df.mapInArrow(run, schema_with(df, **{into: T.ArrayType(T.IntegerType(), False)}))


def decode_tokens(df: DataFrame, tokenizer_path: str, column: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Adds the text of each row's token ids; null ids give an empty text."""
    sent = read_tokenizer(df.sparkSession, tokenizer_path)
    df = df.drop(into)

    def run(batches):
        bpe = _vocabulary(sent)
        for batch in batches:
            texts = []
            for row in batch.column(column):
                texts.append(bpe.decode(row.values.to_numpy()) if row.is_valid else "")
            yield with_arrays(batch, **{into: pa.array(texts, pa.string())})

    return df.mapInArrow(run, schema_with(df, **{into: T.StringType()}))
