"""The trie of conversations that begin alike: what could be computed once and shared.

Each turn gets an id of fixed width, so a conversation is a string of bytes. Tasks put the
conversations they hold into adaptive radix trees and report the nodes at turn borders; the
reports of one node are added up over tasks, so an opening that very many conversations
share is one short row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from hashlib import blake2b, sha256
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.batches import written

#: Bytes of a turn id, all big-endian: the size of its text (4), then a digest of role and text.
WIDTH = 20
SIZE_BYTES = 4
#: A task reports its tree and starts a new one after so many bytes of conversations.
TREE_BYTES = 16 << 20
#: Ids of one node are joined into strings of at most so many.
JOINED_IDS = 10_000


class Node:
    """A radix tree node: the bytes that lead to it from its parent, a value and its children.

    Up to 16 children are searched by their first byte, up to 48 found by an index of 256
    bytes, and more have a place for each byte.
    """

    __slots__ = ("path", "value", "firsts", "children")

    def __init__(self, path: bytes, value=None):
        self.path, self.value = path, value
        self.firsts, self.children = bytearray(), []

    def place(self, first: int) -> int:
        """Where the child with this first byte is; -1 if there is none."""
        if len(self.children) <= 16:
            return self.firsts.find(first)
        if len(self.children) <= 48:
            return self.firsts[first] - 1
        return first if self.children[first] else -1

    def add(self, child: Node) -> None:
        first, count = child.path[0], len(self.children)
        if count > 48:
            self.children[first] = child
        elif count == 48:
            grown = [None] * 256
            for old in (*self.children, child):
                grown[old.path[0]] = old
            self.firsts, self.children = None, grown
        else:
            self.children.append(child)
            if count < 16:
                self.firsts.append(first)
            elif count == 16:
                self.firsts = bytearray(256)
                for i, old in enumerate(self.children, 1):
                    self.firsts[old.path[0]] = i
            else:
                self.firsts[first] = count + 1


def insert(root: Node, key: bytes, value, merge: Callable) -> None:
    """Puts a value at ``key``; one already there is merged with it."""
    node, at = root, 0
    while at < len(key):
        place = node.place(key[at])
        if place < 0:
            node.add(Node(key[at:], value))
            return
        child = node.children[place]
        if not key.startswith(child.path, at):
            # the path was compressed over the place where the keys part
            upper = Node(commonprefix([child.path, key[at : at + len(child.path)]]))
            child.path = child.path[len(upper.path) :]
            upper.add(child)
            node.children[place] = child = upper
        node, at = child, at + len(child.path)
    node.value = value if node.value is None else merge(node.value, value)


class Opening(NamedTuple):
    """A node at a turn border: its id and its parent's, its turns, the last turn's id, values."""

    node: bytes
    parent: bytes | None
    depth: int
    turn: bytes
    here: tuple | None
    below: tuple


def longer(opening: bytes, turn: bytes) -> bytes:
    """The id of an opening that goes on by one turn."""
    return blake2b(opening + turn, digest_size=16).digest()


def openings(root: Node, merge: Callable) -> Iterator[Opening]:
    """All turn borders of a tree; ``below`` merges the values at and under each."""
    order, waiting = [], [(root, None)]
    while waiting:
        node, above = waiting.pop()
        order.append((node, above))
        waiting.extend((child, len(order) - 1) for child in node.children if child)
    totals = [node.value for node, _ in order]
    for i in range(len(order) - 1, 0, -1):
        above = order[i][1]
        totals[above] = totals[i] if totals[above] is None else merge(totals[above], totals[i])
    ends: list[tuple[bytes, int, bytes]] = []  # last border above each node's end, and the bytes since
    if totals[0] is not None:
        yield Opening(b"", None, 0, b"", root.value, totals[0])
    for (node, above), total in zip(order, totals):
        name, depth, rest = (b"", 0, b"") if above is None else ends[above]
        rest += node.path
        start = 0
        while start + WIDTH <= len(rest):
            turn = rest[start : start + WIDTH]
            start += WIDTH
            here = node.value if start == len(rest) else None
            parent, name, depth = name, longer(name, turn), depth + 1
            yield Opening(name, parent, depth, turn, here, total)
        ends.append((name, depth, rest[start:]))


def grown(pairs: Iterable[tuple[bytes, tuple]], merge: Callable) -> Iterator[list[Opening]]:
    """Openings of (key, value) pairs, from one tree after another of bounded size."""
    root, size = Node(b""), 0
    for key, value in pairs:
        insert(root, key, value, merge)
        size += len(key) + WIDTH
        if size >= TREE_BYTES:
            yield list(openings(root, merge))
            root, size = Node(b""), 0
    yield list(openings(root, merge))


def _table(rows: list[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(rows), 10_000):
        columns = zip(*rows[start : start + 10_000])
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per ``conv_id`` with its turns' ids in a row as ``path``.

    Turns stand in the order of ``turn``, nulls first, and turns of one number in the order of
    their ids. A null role or text is empty. ``conversations`` may name ids that have no turns.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    size = F.lpad(F.hex(F.octet_length(text)), 2 * SIZE_BYTES, "0")
    digest = F.substring(F.sha2(F.concat(F.octet_length(role), F.lit(":"), role, text), 256), 1, 2 * (WIDTH - SIZE_BYTES))
    rows = turns.select("conv_id", F.struct("turn", F.concat(size, digest).alias("id")).alias("entry"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    entries = F.sort_array(F.collect_list("entry"))
    path = F.unhex(F.array_join(F.transform(entries, lambda e: e["id"]), ""))
    return rows.where("conv_id is not null").groupBy("conv_id").agg(path.alias("path"))


NODES = pa.schema(
    [("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("size", pa.int64()), ("n_convs", pa.int64()), ("n_ends", pa.int64()), ("conv_id", pa.int64())]
)
SHARES = pa.schema([("node", pa.binary()), ("n_leaves", pa.int64()), ("saved", pa.int64())])


def _members(batches):
    def merge(a, b):
        return a[0] + b[0], min(a[1], b[1])

    def pairs():
        for batch in batches:
            for conv_id, path in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "path"))):
                yield path, (1, conv_id)

    for found in grown(pairs(), merge):
        rows = [
            (o.node, o.parent, o.depth, int.from_bytes(o.turn[:SIZE_BYTES], "big"), o.below[0], o.here[0] if o.here else 0, o.below[1])
            for o in found
        ]
        yield from _table(rows, NODES)


def _shares(batches):
    def merge(a, b):
        return a[0] + b[0], a[1] + b[1]

    def pairs():
        for batch in batches:
            for path, *values in zip(*(batch.column(c).to_pylist() for c in ("path", "leaf", "saved"))):
                yield path, tuple(values)

    for found in grown(pairs(), merge):
        yield from _table([(o.node, *o.below) for o in found], SHARES)


def prefix_nodes(paths: DataFrame) -> DataFrame:
    """Every opening that some conversation of ``conversation_paths`` has, from the empty one on.

    - ``node``, ``parent``: ids of the opening and of the one a turn shorter (null for the root);
    - ``depth``: its turns; ``conv_id``, ``parent_conv_id``: the smallest member of both;
    - ``n_convs``: conversations that start with it; ``n_children``: openings one turn longer;
    - ``n_leaves``: openings at or under it that no conversation continues;
    - ``saved``: over all openings at or under it, bytes of the last text times the
      conversations beyond the first.

    Conversations of equal turns are members of the same nodes. No conversations: no rows.
    """
    reports = paths.mapInArrow(_members, "node binary, parent binary, depth long, size long, n_convs long, n_ends long, conv_id long")
    nodes = reports.groupBy("node", "parent", "depth", "size")
    nodes = written(nodes.agg(F.sum("n_convs").alias("n_convs"), F.sum("n_ends").alias("n_ends"), F.min("conv_id").alias("conv_id")), "openings")

    # what a node adds to those above it; (conv_id, depth) names each node once
    leaf, saved = F.col("n_ends") == F.col("n_convs"), (F.col("n_convs") - 1) * F.col("size")
    adding = nodes.select("conv_id", "depth", leaf.cast("long").alias("leaf"), saved.alias("saved")).where("leaf > 0 or saved > 0")
    adding = adding.join(paths, "conv_id").select(F.substring("path", F.lit(1), (F.col("depth") * WIDTH).cast("int")).alias("path"), "leaf", "saved")
    shares = adding.mapInArrow(_shares, "node binary, n_leaves long, saved long")
    children = nodes.where("depth > 0").select(F.col("parent").alias("node"), F.lit(1).cast("long").alias("n_children"))
    tallies = nodes.select("node", F.struct("parent", "depth", "conv_id", "n_convs").alias("own"))
    tallies = tallies.unionByName(shares, allowMissingColumns=True).unionByName(children, allowMissingColumns=True)
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_children", "n_leaves", "saved")]
    found = tallies.groupBy("node").agg(F.max("own").alias("own"), *sums).select("node", "own.*", *[c for c in ("n_children", "n_leaves", "saved")])

    # the root has one row, so its many children need no shuffle to meet it
    root = nodes.where("depth = 0").select(F.col("conv_id").alias("parent_conv_id"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    top = found.where("depth = 1").join(F.broadcast(root))
    deep = found.where("depth > 1").join(above, "parent")
    return found.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")).unionByName(top).unionByName(deep)


def end_digests(paths: DataFrame) -> DataFrame:
    """For each node where conversations end, the SHA-256 of their rising ids joined by commas.

    Ids are joined in ranges first, so that the last step, which must read a node's ids in
    order, streams a few long strings.
    """

    def ends(batches):
        for batch in batches:
            names = []
            for path in batch.column("path").to_pylist():
                name = b""
                for start in range(0, len(path), WIDTH):
                    name = longer(name, path[start : start + WIDTH])
                names.append(name)
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), batch.column("conv_id")], names=["node", "conv_id"])

    def join(batches):
        now, ids, schema = None, [], pa.schema([("node", pa.binary()), ("first", pa.int64()), ("ids", pa.string())])
        for batch in batches:
            rows = []
            for node, conv_id in zip(*(c.to_pylist() for c in batch.columns)):
                if ids and (node != now or len(ids) >= JOINED_IDS):
                    rows.append((now, ids[0], ",".join(map(str, ids))))
                    ids = []
                now = node
                ids.append(conv_id)
            yield from _table(rows, schema)
        if ids:
            yield from _table([(now, ids[0], ",".join(map(str, ids)))], schema)

    def digest(batches):
        now, running, schema = None, None, pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])
        for batch in batches:
            rows = []
            for node, ids in zip(*(batch.column(c).to_pylist() for c in ("node", "ids"))):
                if running and node == now:
                    running.update(f",{ids}".encode())
                    continue
                if running:
                    rows.append((now, running.hexdigest()))
                now, running = node, sha256(ids.encode())
            yield from _table(rows, schema)
        if running:
            yield from _table([(now, running.hexdigest())], schema)

    parts = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = paths.mapInArrow(ends, "node binary, conv_id long").repartitionByRange(parts, "node", "conv_id")
    joined = found.sortWithinPartitions("node", "conv_id").mapInArrow(join, "node binary, first long, ids string")
    return joined.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digest, "node binary, ends_sha256 string")
