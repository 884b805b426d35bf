"""The conversation trie against plain dictionaries."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from millwright.llm import jobs, prefix_trie
from millwright.llm.prefix_trie import WIDTH


def add(a, b):
    return a[0] + b[0], min(a[1], b[1])


@pytest.mark.parametrize("kinds, longest", [(2, 9), (20, 4), (300, 3)])  # few, some and very many children
def test_tree_counts_every_opening(kinds, longest):
    draw = random.Random(kinds)
    turns = [bytes(draw.choices(b"\x00\x01\xff", k=WIDTH - 1)) + bytes([i % 256]) for i in range(kinds)]
    turns += [bytes([i]) * WIDTH for i in range(min(kinds, 256))]
    keys = [tuple(draw.choices(range(len(turns)), k=draw.randint(0, longest))) for _ in range(3000)]
    want, ends = defaultdict(int), defaultdict(int)
    for key in keys:
        path = tuple(turns[i] for i in key)
        ends[path] += 1
        for depth in range(len(path) + 1):
            want[path[:depth]] += 1
    root = prefix_trie.Node(b"")
    for i, key in enumerate(keys):
        prefix_trie.insert(root, b"".join(turns[k] for k in key), (1, i), add)
    found = {o.node: o for o in prefix_trie.openings(root, add)}
    assert len(found) == len(want)
    for path, count in want.items():
        name = b""
        for turn in path:
            name = prefix_trie.longer(name, turn)
        assert found[name].below[0] == count and (found[name].here or (0,))[0] == ends[path] and found[name].depth == len(path)


# chat turns made up for the test
TURNS = [
    (1, 0, "user", "hi"), (1, 1, "bot", "hello"), (1, 2, "user", "bye"),
    (2, 1, "bot", "hello"), (2, 0, "user", "hi"),
    (3, 0, "user", "hi"), (3, 1, "bot", "hello"),
    (4, None, "user", "hi"), (4, 0, "bot", "other é"),
    (5, 0, None, None), (6, 0, "", ""), (6, 1, "", ""), (6, 1, "", ""),
    (None, 0, "user", "nobody's"),
]


def plain(turns, conversations):
    members, texts = defaultdict(list), {i: [] for i in conversations}
    for conv, turn, role, text in sorted(turns, key=lambda t: (t[0] or 0, -1 if t[1] is None else t[1])):
        if conv is not None:
            texts.setdefault(conv, []).append((role or "", text or ""))
    for conv, own in texts.items():
        for depth in range(len(own) + 1):
            members[tuple(own[:depth])].append(conv)
    out = []
    for path, of in members.items():
        under = [p for p in members if p[: len(path)] == path]
        leaves = [p for p in under if not any(q[:-1] == p for q in members if q)]
        ids = ",".join(str(c) for c in sorted(of) if len(texts[c]) == len(path))
        out.append((
            min(of), len(path), min(members[path[:-1]]) if path else None, len(of), sum(p[:-1] == path for p in members if p),
            len(leaves), sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in under if p), sha256(ids.encode()).hexdigest(),
        ))
    return sorted(out)


@pytest.mark.parametrize("tree_bytes, joined", [(16 << 20, 10_000), (1, 1)])
def test_openings_of_conversations(spark, monkeypatch, tree_bytes, joined):
    monkeypatch.setattr(prefix_trie, "TREE_BYTES", tree_bytes)
    monkeypatch.setattr(prefix_trie, "JOINED_IDS", joined)
    turns = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn long, role string, text string, node string")
    conversations = spark.createDataFrame([(i,) for i in (1, 7, 0, 8)], "conv_id long")  # three have no turns
    found = jobs.opening_digests(turns.repartition(3), conversations)
    assert sorted(tuple(r) for r in found.collect()) == plain(TURNS, [1, 7, 0, 8])


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert jobs.opening_digests(none, none.select("conv_id")).count() == 0
