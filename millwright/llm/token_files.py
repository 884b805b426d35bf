"""Token files compressed by a grammar, from which any stretch of tokens can be read.

Texts are encoded with the tokenizers library in the order of their keys. Each block of
tokens is stored as a Re-Pair grammar: frequent pairs of ids are replaced by new symbols,
again and again, and what is left is a short sequence with its rules. The number of tokens
that each symbol stands for is stored too, so a reader finds a token without expanding
what comes before it.

One row of a token table is one block:

- ``part``, ``place``: its task's range of keys and its place in there;
- ``before``, ``n_tokens``: tokens of the part before the block, and in it;
- ``terminals``: ids below this one are tokens, the others are rules in order;
- ``rules``, ``lengths``, ``sequence``: byte planes of 32-bit numbers (see ``pack``), the
  rules as all left sides followed by all right sides;
- ``keys``, ``sizes``: the documents of the block and their token counts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from millwright.llm.batches import batches_of, slices
from millwright.llm.bpe import byte_letters, read_tokenizer

#: A block is closed after the document that brings it to so many tokens.
BLOCK_TOKENS = 1 << 19
#: A pair becomes a rule if it would replace at least so many places of its block.
LEAST_USES = 16
#: Replacing ends with a round that shortens the sequence by less than this share.
LEAST_GAIN = 0.05
#: Stretches of text that an encoder remembers.
REMEMBERED = 400_000
#: New stretches that are encoded at once: each takes about a thousand bytes meanwhile.
LEARNT_AT_ONCE = 10_000
#: Bytes of text encoded at once, or one longer text, and the most rows sent to a task at once.
SLICE_BYTES = 4 << 20
BATCH_ROWS = 1000


def pack(numbers: np.ndarray) -> bytes:
    """32-bit numbers as planes: all lowest bytes, then all second bytes, and so on."""
    return np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def unpack(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


def spread(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` consecutive numbers from ``first[i]`` on, for each i in turn."""
    ends = np.cumsum(counts)
    return np.repeat(first - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)


class Grammar:
    """A sequence of symbols; symbol ``terminals + i`` stands for the pair ``left[i], right[i]``."""

    def __init__(self, terminals: int, left: np.ndarray, right: np.ndarray, lengths: np.ndarray, sequence: np.ndarray):
        self.terminals, self.left, self.right, self.lengths, self.sequence = terminals, left, right, lengths, sequence

    def tokens(self, first: int = 0, past: int | None = None) -> np.ndarray:
        """Tokens ``first`` up to ``past``; only the symbols that cover them are expanded."""
        sizes = np.ones(len(self.sequence), np.int64)
        rules = self.sequence >= self.terminals
        sizes[rules] = self.lengths[self.sequence[rules] - self.terminals]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        past = total if past is None else min(past, total)
        if first >= past:
            return np.empty(0, np.int64)
        low, high = np.searchsorted(ends, [first, past - 1], side="right")
        start = int(ends[low] - sizes[low])
        symbols = self.sequence[low : high + 1]
        # each rule is expanded once and then copied to its places
        known, numbers = np.unique(symbols[rules[low : high + 1]], return_inverse=True)
        pool = np.concatenate((np.arange(self.terminals), self._expanded(known)))
        begins = symbols.copy()
        own = self.lengths[known - self.terminals]
        begins[rules[low : high + 1]] = (self.terminals + np.cumsum(own) - own)[numbers]
        return pool[spread(begins, sizes[low : high + 1])][first - start : past - start]

    def _expanded(self, symbols: np.ndarray) -> np.ndarray:
        while (rules := symbols >= self.terminals).any():
            places = np.cumsum(1 + rules) - 1 - rules
            wider = np.empty(len(symbols) + np.count_nonzero(rules), np.int64)
            wider[places] = symbols
            pairs = symbols[rules] - self.terminals
            wider[places[rules]], wider[places[rules] + 1] = self.left[pairs], self.right[pairs]
            symbols = wider
        return symbols


def frequent_pairs(sequence: np.ndarray, turn: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Where pairs of symbols can be replaced at once, and a number for the pair of each place.

    Pairs are counted in slots, and of several pairs in one slot one is taken; ``turn``
    deals them anew. Of overlapping places the more frequent pair wins, in a run of equal
    symbols every second place.
    """
    bits = min(24, max(12, len(sequence).bit_length() - 1))
    narrow = sequence.astype(np.uint32)
    mixed = (narrow[:-1] * np.uint32(0x9E3779B1 + 2 * turn) ^ narrow[1:]) * np.uint32(0x85EBCA77)
    slot = (mixed >> np.uint32(32 - bits)).astype(np.int64)
    often = np.flatnonzero((np.bincount(slot, minlength=1 << bits) >= least)[slot])
    slot = slot[often]
    pairs = narrow[often].astype(np.uint64) << np.uint64(32) | narrow[often + 1]
    holder = np.zeros(1 << bits, np.uint64)
    holder[slot] = pairs
    own = np.flatnonzero(holder[slot] == pairs)
    often, slot = often[own], slot[own]
    uses = np.bincount(slot, minlength=1 << bits)[slot]
    enough = np.flatnonzero(uses >= least)
    often, slot, uses = often[enough], slot[enough], uses[enough]
    here = uses << bits | slot
    before, after = np.zeros_like(here), np.zeros_like(here)
    touching = np.diff(often) == 1
    before[1:], after[:-1] = here[:-1] * touching, here[1:] * touching
    chosen = (here >= before) & (here >= after)
    runs = here == before
    if runs.any():
        numbers = np.arange(len(often), dtype=np.int32)
        chosen &= (numbers - np.maximum.accumulate(np.where(runs, 0, numbers))) & 1 == 0
    chosen = np.flatnonzero(chosen)
    often, slot = often[chosen], slot[chosen]
    stay = np.bincount(slot, minlength=1 << bits)[slot] >= least
    return often[stay], slot[stay]


def compress(tokens: np.ndarray, least: int = LEAST_USES) -> Grammar:
    """The Re-Pair grammar of ``tokens``; many pairs are replaced in each round."""
    sequence = tokens.astype(np.int64)
    terminals = int(sequence.max(initial=0)) + 1
    left, right, lengths = (np.empty(0, np.int64) for _ in range(3))
    turn, gain = 0, 1.0
    while gain >= LEAST_GAIN and len(sequence) > 1:
        places, pair = frequent_pairs(sequence, turn, least)
        some = np.full(pair.max(initial=0) + 1, -1)
        some[pair] = np.arange(len(pair))
        rule = (np.cumsum(some >= 0) - 1)[pair]
        some = some[some >= 0]
        first, second = sequence[places[some]], sequence[places[some] + 1]
        size = np.concatenate((np.ones(terminals, np.int64), lengths))
        sequence[places] = terminals + len(left) + rule
        left, right = np.concatenate((left, first)), np.concatenate((right, second))
        lengths = np.concatenate((lengths, size[first] + size[second]))
        stay = np.ones(len(sequence), bool)
        stay[places + 1] = False
        gain = len(places) / len(sequence)
        sequence = sequence[stay]
        turn += 1
    return Grammar(terminals, left, right, lengths, sequence)


#: Kinds of bytes, as bits.
VISIBLE, LETTER, STOP, LINE, GAP, LATER, TWO, LATIN = (1 << i for i in range(8))


def _kinds(byte: int) -> int:
    return (
        VISIBLE * (32 < byte < 127)
        | LETTER * (byte < 128 and chr(byte).isalpha())
        | STOP * (chr(byte) in ".,;:!?")
        | LINE * (byte == 10)
        | GAP * (byte in (10, 32))
        | LATER * (127 < byte < 0xC0)
        # two-byte characters from U+00C0 on are never white space
        | TWO * (0xC2 < byte < 0xE0)
        # up to U+024F all are letters but two signs
        | LATIN * (0xC2 < byte < 0xCA)
    )


KINDS = bytes(map(_kinds, range(256)))
#: The text of bytes, read as Latin-1, in the letters of a byte-level vocabulary.
LETTERS = {byte: letter for letter, byte in byte_letters().items()}


def cuts(data: np.ndarray) -> np.ndarray:
    """Bytes of UTF-8 text before which the text can be cut without changing its tokens.

    White space never joins what stands before it; a stop never joins a letter before it; a
    single line break never joins what follows.
    """
    back = np.frombuffer(bytes(2) + data.tobytes().translate(KINDS), np.uint8)
    here, one, two = back[2:], back[1:-1], back[:-2]
    found = (here & GAP != 0) & ((one & VISIBLE != 0) | (one & LATER != 0) & (two & TWO != 0))
    found |= (here & STOP != 0) & (one & LETTER != 0)
    return found | (one & LINE != 0) & (two & here & VISIBLE != 0)


class Encoder:
    """Token ids as the tokenizers library gives them, each different stretch encoded once.

    Texts are cut where no token of a byte-level tokenizer crosses (see ``cuts``), so that
    stretches can be encoded on their own.
    """

    def __init__(self, definition: str):
        self.library = Tokenizer.from_str(definition)
        self.plain = self.library.normalizer is None
        self.known = pa.array([], pa.string())
        self.ids, self.first, self.count = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)
        self.again = np.empty(0, bool)

    def forget(self) -> None:
        """Keeps the stretches that came again since they were learnt or last kept."""
        again = np.flatnonzero(self.again)
        self.known = self.known.take(pa.array(again))
        counts = self.count[again]
        self.ids = self.ids[spread(self.first[again], counts)]
        self.first, self.count = np.cumsum(counts) - counts, counts
        self.again = np.zeros(len(again), bool)

    def learn(self, new: pa.Array) -> None:
        """Encodes new stretches: a space and a word is one input of the model, others are split by the library."""
        ends = np.frombuffer(new.buffers()[1], np.int32)[new.offset :][: len(new) + 1]
        data = np.frombuffer(new.buffers()[2], np.uint8)[ends[0] : ends[-1]]
        ends = ends - ends[0]
        kinds = np.frombuffer(data.tobytes().translate(KINDS), np.uint8)
        others = np.concatenate(([0], np.cumsum(kinds & (LETTER | LATIN | LATER) == 0)))
        word = (data[ends[:-1]] == 32) & (np.diff(others[ends]) == 1) & (np.diff(ends) > 1) & self.plain
        joined = data[np.repeat(word, np.diff(ends))].tobytes()
        word[word] = [w.isalpha() for w in joined.decode().split(" ")[1:]]
        joined = data[np.repeat(word, np.diff(ends))].tobytes().decode("latin-1").translate(LETTERS)
        space, tokenize = LETTERS[32], self.library.model.tokenize
        words = [[t.id for t in tokenize(space + w)] for w in joined.split(space)[1:]]
        rest = self.library.encode_batch_fast(new.filter(pa.array(~word)).to_pylist(), add_special_tokens=False)
        rest = [e.ids for e in rest]
        count, first = np.empty(len(new), np.int64), np.empty(len(new), np.int64)
        count[word], count[~word] = [len(i) for i in words], [len(i) for i in rest]
        filled = len(self.ids)
        for kind in (word, ~word):
            first[kind] = filled + np.cumsum(count[kind]) - count[kind]
            filled += int(count[kind].sum())
        ids = np.fromiter(chain.from_iterable(chain(words, rest)), np.int32, filled - len(self.ids))
        self.ids, self.first = np.concatenate((self.ids, ids)), np.concatenate((self.first, first))
        self.count = np.concatenate((self.count, count))
        self.again = np.concatenate((self.again, np.zeros(len(new), bool)))
        self.known = pa.concat_arrays([self.known, new])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
        text_ends = np.cumsum(sizes)
        data = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
        cut = cuts(data)
        cut[(text_ends - sizes)[sizes > 0]] = True
        starts = np.flatnonzero(cut)
        offsets = np.append(starts, len(data)).astype(np.int32)
        stretches = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data)).dictionary_encode()
        if len(self.known) > REMEMBERED:
            self.forget()
        place = pc.index_in(stretches.dictionary, self.known)
        new = stretches.dictionary.filter(place.is_null())
        numbers = pc.fill_null(place, -1).to_numpy().astype(np.int64)
        self.again[numbers[numbers >= 0]] = True
        numbers[numbers < 0] = len(self.known) + np.arange(len(new))
        for start in range(0, len(new), LEARNT_AT_ONCE):
            self.learn(new.slice(start, LEARNT_AT_ONCE))
        numbers = numbers[stretches.indices.to_numpy()]
        counts = self.count[numbers]
        ids = self.ids[spread(self.first[numbers], counts)]
        upto = np.concatenate(([0], np.cumsum(counts)))[np.searchsorted(starts, text_ends)]
        return ids, np.diff(upto, prepend=0)


_encoders: dict[int, Encoder] = {}


def _encoder(sent) -> Encoder:
    key = hash(sent.value)
    if key not in _encoders:
        # tasks use all cores already, and each thread of the library keeps memory
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _encoders.clear()
        _encoders[key] = Encoder(sent.value)
    return _encoders[key]


def _blocks(key: T.DataType) -> T.StructType:
    return (
        T.StructType()
        .add("part", T.IntegerType())
        .add("place", T.IntegerType())
        .add("before", T.LongType())
        .add("n_tokens", T.LongType())
        .add("terminals", T.IntegerType())
        .add("rules", T.BinaryType())
        .add("lengths", T.BinaryType())
        .add("sequence", T.BinaryType())
        .add("keys", T.ArrayType(key))
        .add("sizes", T.ArrayType(T.LongType()))
    )


def write_tokens(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int, key: str = "doc_id", column: str = "text"
) -> None:
    """Encodes whole texts in ascending order of ``key`` and writes them as a new token table.

    Each text is followed by ``end_id``; a null or empty text has that id alone. Null keys
    come first and rows with one key stand together, ordered by a hash of their text. A
    task holds one block of about ``BLOCK_TOKENS`` tokens, or one longer text, at a time.
    """
    spark = docs.sparkSession
    sent = read_tokenizer(spark, tokenizer_path)
    schema = _blocks(docs.schema[key].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(sent), TaskContext.get().partitionId()
        keys, sizes, held, place, before = [], [], [], 0, 0

        def block() -> pa.RecordBatch:
            tokens = np.concatenate(held)
            found = compress(tokens)
            packed = [pack(np.concatenate((found.left, found.right))), pack(found.lengths), pack(found.sequence)]
            numbers = [np.int32(part), np.int32(place), before, len(tokens), np.int32(found.terminals)]
            columns = [pa.array([v]) for v in (*numbers, *packed)]
            for parts in (keys, sizes):
                flat = pa.concat_arrays(parts)
                columns.append(pa.ListArray.from_arrays(pa.array([0, len(flat)], pa.int32()), flat))
            return pa.RecordBatch.from_arrays(columns, names=schema.fieldNames())

        for rows, texts in slices(batches, column, SLICE_BYTES):
            ids, counts = encoder.encode(texts)
            ids = np.insert(ids, np.cumsum(counts), end_id)
            counts = counts + 1
            filled = sum(map(len, held)) + np.cumsum(counts)
            # a block ends with the first document that reaches the next multiple
            turns = np.flatnonzero(np.diff(filled // BLOCK_TOKENS, prepend=0)) + 1
            ends, done = np.cumsum(counts), 0
            for to in [*turns[turns < len(counts)], len(counts)]:
                start = ends[done - 1] if done else 0
                keys.append(rows.column(key).slice(done, to - done))
                sizes.append(pa.array(counts[done:to]))
                held.append(ids[start : ends[to - 1]])
                if to in turns:
                    yield block()
                    before += sum(map(len, held))
                    place += 1
                    keys, sizes, held = [], [], []
                done = to
        if held:
            yield block()

    order = [F.col(key), F.xxhash64(column)]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(key, column).repartitionByRange(parts, *order).sortWithinPartitions(*order)
    with batches_of(spark, BATCH_ROWS):
        rows.mapInArrow(run, schema).write.parquet(path)


def open_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The blocks of a token table, each with ``start``: how many tokens of the table precede it."""
    blocks = spark.read.parquet(path)
    # one row for each task that wrote the table
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("start"))
    joined = blocks.join(F.broadcast(parts), "part")
    return joined.withColumn("start", F.col("start") + F.col("before"))


def _grammar(row: dict) -> Grammar:
    rules = unpack(row["rules"])
    half = len(rules) // 2
    return Grammar(row["terminals"], rules[:half], rules[half:], unpack(row["lengths"]), unpack(row["sequence"]))


def read_documents(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """One row per document: ``key``, ``start`` (tokens of the table before it) and ``tokens``,
    its ids as little-endian unsigned 32-bit numbers. Run it within ``batches_of`` a few rows."""
    blocks = open_tokens(spark, path)
    schema = T.StructType().add(key, blocks.schema["keys"].dataType.elementType)
    schema = schema.add("start", T.LongType()).add("tokens", T.BinaryType())

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                keys = row.column("keys").flatten()
                sizes = row.column("sizes").flatten().to_numpy()
                found = {name: row.column(name)[0].as_py() for name in ("terminals", "rules", "lengths", "sequence")}
                data = _grammar(found).tokens().astype("<u4").tobytes()
                ends = np.cumsum(sizes)
                offsets = pa.py_buffer(np.concatenate(([0], 4 * ends)).astype(np.int32))
                tokens = pa.Array.from_buffers(pa.binary(), len(sizes), [None, offsets, pa.py_buffer(data)])
                starts = pa.array(row.column("start")[0].as_py() + ends - sizes)
                yield pa.RecordBatch.from_arrays([keys, starts, tokens], names=schema.names)

    return blocks.mapInArrow(run, schema)


def read_stretch(spark: SparkSession, path: str, first: int, count: int) -> np.ndarray:
    """Tokens ``first`` to ``first + count`` of the whole table, from the few blocks that hold them."""
    past = first + count
    blocks = open_tokens(spark, path).where((F.col("start") < past) & (F.col("start") + F.col("n_tokens") > first))
    rows = blocks.select("start", "terminals", "rules", "lengths", "sequence").orderBy("start").collect()
    found = [_grammar(r.asDict()).tokens(max(0, first - r.start), past - r.start) for r in rows]
    return np.concatenate([np.empty(0, np.int64), *found])
