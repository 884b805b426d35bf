"""Chat formatting: turns of conversations laid out as marked text, with a loss mask.

The lengths of all segments of a batch (turn headers, texts, turn ends) give their offsets
in one preallocated buffer, and their bytes are scattered into it column by column. The
buffer then is the data of an Arrow string column, without a string made per turn.

A turn reads ``<s>[INST] role [/INST]text</s>``. Where a text or role holds one of these
marks, a backslash is put into the mark; reading takes it out again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

HEAD, MIDDLE, END = "<s>[INST] ", " [/INST]", "</s>"
MARKS = r"(s>|/s>|INST\]|/INST\])"
TURN = re.compile(r"<s>\[INST\] (.*?) \[/INST\](.*?)</s>", re.DOTALL)
ESCAPED = re.compile(r"([<\[])\\(\\*)" + MARKS)
#: A conversation of more bytes goes on in a further row, cut between turns.
ROW_BYTES = 16 << 20

SCHEMA = (
    "conv_id long, part int, n_turns int, formatted string, loss_spans array<struct<start:int,end:int>>"
)


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.fill_null(texts, ""), r"([<\[])(\\*)" + MARKS, r"\1\\\2\3")


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text) if "\\" in text else text


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The data of a string array and the length of each value."""
    texts = pa.concat_arrays([texts.cast(pa.large_string())])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], np.diff(offsets)


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All turns in one buffer, where each turn starts (and the last ends), where its text starts."""
    names = escape(roles).dictionary_encode()
    heads = pa.array([f"{HEAD}{name}{MIDDLE}" for name in names.dictionary.to_pylist()], pa.large_string())
    columns = [_bytes(heads.take(names.indices)), _bytes(escape(texts))]
    end = np.frombuffer(END.encode(), np.uint8)
    columns.append((np.tile(end, len(texts)), np.full(len(texts), len(end))))

    sizes = np.stack([size for _, size in columns], 1)
    starts = np.concatenate(([0], np.cumsum(sizes.ravel())))
    out = np.empty(starts[-1], np.uint8)
    for k, (data, size) in enumerate(columns):
        before = np.cumsum(size) - size
        out[np.repeat(starts[k:-1:3] - before, size) + np.arange(len(data))] = data
    return out, starts[::3], starts[1::3]


def rows(turns: pa.Table, part: int) -> pa.RecordBatch:
    """Formatted conversations of turns in order; the first one is at its given part."""
    ids = turns["conv_id"].combine_chunks()
    roles, texts = turns["role"].combine_chunks(), turns["text"].combine_chunks()
    out, starts, bodies = assemble(roles, texts)
    change = pc.fill_null(pc.not_equal(ids[1:], ids[:-1]), False).to_numpy(zero_copy_only=False)
    change |= ids.is_null()[1:].to_numpy(zero_copy_only=False) != ids.is_null()[:-1].to_numpy(zero_copy_only=False)
    first = np.concatenate(([0], np.flatnonzero(change) + 1))
    edges = np.append(first, len(ids))
    formatted = pa.StringArray.from_buffers(len(first), pa.py_buffer(starts[edges].astype(np.int32)), pa.py_buffer(out))

    # places in characters: bytes that do not continue a character, counted up to each byte
    chars = np.concatenate(([0], np.cumsum((out & 0xC0) != 0x80)))
    origin = np.repeat(chars[starts[first]], np.diff(edges))
    taught = pc.fill_null(pc.equal(roles, "assistant"), False).to_numpy(zero_copy_only=False)
    begin, end = chars[bodies] - origin, chars[starts[1:] - len(END)] - origin
    counts = np.concatenate(([0], np.cumsum(taught)))[edges]
    spans = pa.StructArray.from_arrays(
        [pa.array(begin[taught].astype(np.int32)), pa.array(end[taught].astype(np.int32))], names=["start", "end"]
    )
    parts = np.zeros(len(first), np.int32)
    parts[0] = part
    return pa.RecordBatch.from_arrays(
        [
            ids.take(pa.array(first)),
            pa.array(parts),
            pa.array(np.diff(edges).astype(np.int32)),
            formatted,
            pa.ListArray.from_arrays(pa.array(counts.astype(np.int32)), spans),
        ],
        names=["conv_id", "part", "n_turns", "formatted", "loss_spans"],
    )


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keeps the last conversation back until its end or until it fills a row.

    After a filled row, ``part`` is the next one of conversation ``filled``, if that goes on.
    """
    held, part, filled = None, 0, None
    for batch in batches:
        for start in range(0, batch.num_rows, 2000):
            turns = pa.Table.from_batches([batch.slice(start, 2000)])
            if held is not None:
                turns = pa.concat_tables([held, turns])
            ids = turns["conv_id"].to_pylist()
            if held is None and ids[0] != filled:
                part = 0
            last = len(ids) - 1
            while last and ids[last - 1] == ids[-1]:
                last -= 1
            if last:
                yield rows(turns.slice(0, last), part)
                part = 0
            held = turns.slice(last)
            if held.nbytes > ROW_BYTES:
                yield rows(held, part)
                held, part, filled = None, part + 1, ids[-1]
    if held is not None:
        yield rows(held, part)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation: its formatted text and the places of what to learn.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; turns come in the order of ``turn``,
    then of role and text, nulls first, and repeated ones stay. Null roles and texts are
    empty; turns without a ``conv_id`` form one conversation. ``loss_spans`` are the texts of
    the assistant, in characters of ``formatted``. A conversation of more than ``ROW_BYTES``
    takes several rows, numbered by ``part``, so no task holds one whole.
    """
    ordered = (
        turns.select("conv_id", "turn", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
    )
    return ordered.drop("turn").mapInArrow(_format, SCHEMA)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation as they were before."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]
