"""Near-duplicate detection by Order MinHash.

A text is its runs of five words, each labelled with how often it occurred before, so no
two are equal. A sketch takes the few with the smallest hashes and keeps their text order;
texts that agree in a sketch share both wording and sequence. Such candidates are aligned
within a band and linked from a similarity of 0.8 on. Groups of links are joined to classes.

Texts are first compared with one hub for each sketch. All pairs that agree in a sketch and
are still in different classes are compared after that, so no link between them is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from millwright.llm.batches import batches_of, slices, split_words, written

SHINGLE = 5
SIMILAR = 0.8
SKETCHES = 16
#: Shingles in a sketch: more of them make chance meetings rarer, and so do fewer sketches.
ORDERED = 3
#: Bits of a text's outline, in whole 64-bit numbers.
OUTLINE = 1024
#: Large groups of texts are compared in parts of about this many.
PART_ROWS = 4000
#: Texts, or pairs of texts with all their shingles, that a task compares at once.
BATCH_ROWS = 500
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Texts with more shingles are sketched one hash function at a time, to save memory.
LONG = 20_000


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


def shingles(texts: pa.Array) -> list[np.ndarray]:
    """Hashes of each text's runs of five words in text order, labelled by occurrence.

    Words are compared in lower case and without punctuation. A text of fewer words is one
    run; a text without words has none.
    """
    words = split_words(texts)
    bare = ["".join(filter(str.isalnum, w)).lower() for w in words.vocabulary]
    hashes = np.array([xxh64_intdigest(w) for w in bare] or [0], np.uint64)
    words = words.keep(np.array([bool(w) for w in bare] or [False]))
    each = hashes[words.codes]
    out = []
    for start, end in zip(words.starts, words.starts[1:]):
        own = each[start:end]
        runs = max(len(own) - SHINGLE + 1, min(len(own), 1))
        total = np.zeros(runs, np.uint64)
        for k in range(min(SHINGLE, len(own))):
            total = mixed(total + own[k : k + runs])
        distinct, number, counts = np.unique(total, return_inverse=True, return_counts=True)
        if len(distinct) < runs:
            order = np.argsort(number, kind="stable")
            before = np.empty(runs, np.uint64)
            before[order] = np.arange(runs) - np.repeat(np.cumsum(counts) - counts, counts)
            total = mixed(total + before)
        out.append(total)
    return out


def sketch(own: np.ndarray) -> np.ndarray:
    """For each hash function, one number for the smallest shingles in their text order."""
    factors = mixed(np.arange(1, SKETCHES + 1, dtype=np.uint64)) | np.uint64(1)
    most = min(ORDERED, len(own))
    out = np.zeros(SKETCHES, np.uint64)
    step = 1 if len(own) > LONG else SKETCHES
    for i in range(0, SKETCHES, step):
        hashed = (own ^ factors[i : i + step, None]) * factors[i : i + step, None]
        chosen = np.argpartition(hashed, most - 1, axis=1)[:, :most]
        chosen.sort(axis=1)
        for k in range(most):
            out[i : i + step] = mixed(out[i : i + step] + own[chosen[:, k]])
    return out.view(np.int64)


def outline(own: np.ndarray) -> np.ndarray:
    """Bits that each shingle flips one of: two texts differ in at least as many shingles as bits."""
    flips = np.bincount((mixed(own) % np.uint64(OUTLINE)).astype(np.int64), minlength=OUTLINE)
    return np.packbits((flips & 1).astype(bool)).view(np.int64)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared shingles in the same order, as a part of all shingles of both.

    No shingle occurs twice in a text, so the best alignment is the longest increasing run
    of places. Pairs further apart than the band cannot be part of one that is similar enough.
    """
    if min(len(a), len(b)) < SIMILAR * max(len(a), len(b)):
        return 0.0
    _, at, other = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(at - other) <= (1 - SIMILAR) * max(len(a), len(b)) + 1
    places = other[near][np.argsort(at[near])]
    if len(places) < SIMILAR * max(len(a), len(b)):
        return 0.0
    shared = len(places)
    if np.any(np.diff(places) < 0):
        ends = np.empty(len(places), places.dtype)
        shared = 0
        for place in places:
            k = int(np.searchsorted(ends[:shared], place))
            ends[k] = place
            shared = max(shared, k + 1)
    return shared / (len(a) + len(b) - shared)


def sketched(docs: DataFrame) -> DataFrame:
    """One row for each different text: its hash, least id, sketches (none without words),
    number of shingles and outline."""

    def run(batches):
        for batch, texts in slices(batches):
            each = shingles(texts)
            sketches = [sketch(s) if len(s) else s.view(np.int64) for s in each]
            numbers = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    batch.column("node"),
                    pa.array(sketches, numbers),
                    pa.array([len(s) for s in each], pa.int64()),
                    pa.array([outline(s) for s in each], numbers),
                ],
                names=["id", "node", "sketches", "shingles", "outline"],
            )

    each = docs.mapInArrow(run, "id long, node long, sketches array<long>, shingles long, outline array<long>")
    first = [F.first(c).alias(c) for c in ("sketches", "shingles", "outline")]
    return each.groupBy("node").agg(F.min("id").alias("id"), *first)


def candidates(texts: DataFrame) -> DataFrame:
    """First pairs to compare: every text with the hub of each of its groups.

    ``pairs_apart`` finds all other pairs that agree in a sketch and are not joined by these.

    The hub is the text that meets most others in all its sketches, which is the original
    among edited copies. A group is met a second time by the next sketch as well; these
    smaller groups have hubs of their own, for texts that only resemble each other.
    """
    slot = F.posexplode(
        F.concat(
            "sketches",
            F.transform("sketches", lambda s, i: F.xxhash64(s, F.get("sketches", (i + 1) % SKETCHES))),
        )
    ).alias("slot", "value")
    rows = texts.where(F.size("sketches") > 0).select("node", slot)
    groups = rows.groupBy("slot", "value").agg(F.count("*").alias("size")).where("size > 1")
    met = rows.join(groups, ["slot", "value"])
    popular = met.groupBy("node").agg(F.sum("size").alias("meetings"))
    ranked = met.join(popular, "node").select("slot", "value", "node", "meetings")
    hubs = ranked.groupBy("slot", "value").agg(F.max(F.struct("meetings", "node"))["node"].alias("hub"))
    return ranked.join(hubs, ["slot", "value"]).where("node != hub").select("node", "hub").distinct()


def may_link() -> Column:
    """False only for pairs that are less similar than 0.8: others differ in at most a ninth of
    the shingles of both, and so do their outlines."""
    bits = (F.bit_count(F.get("outline", F.lit(i)).bitwiseXOR(F.get("hub_outline", F.lit(i)))) for i in range(OUTLINE // 64))
    return sum(bits, F.lit(0)) * 9 <= F.col("shingles") + F.col("hub_shingles")


def as_hub(rows: DataFrame, *shared: str) -> DataFrame:
    """The rows with ``hub`` for ``node`` and before the names of the columns not ``shared``."""
    names = {c: "hub" if c == "node" else f"hub_{c}" for c in rows.columns if c not in shared}
    return rows.withColumnsRenamed(names)


def plausible(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs that are worth an alignment."""
    outlines = texts.select("node", "shingles", "outline")
    return pairs.join(outlines, "node").join(as_hub(outlines), "hub").where(may_link()).select("node", "hub")


def pairs_apart(texts: DataFrame, roots: DataFrame) -> DataFrame:
    """All pairs that agree in a sketch, are in different classes and may be linked.

    ``agreed`` is the number of sketches in which they agree. The texts of a large group are
    dealt into parts, and each two parts are compared on their own.
    """
    rows = texts.join(roots, "node").select("node", "root", "shingles", "outline", F.posexplode("sketches").alias("slot", "value"))
    groups = rows.groupBy("slot", "value").agg(
        F.min("root").alias("least"), F.max("root").alias("most"), F.ceil(F.count("*") / PART_ROWS).alias("parts")
    )
    rows = rows.join(groups.where("least != most").drop("least", "most"), ["slot", "value"])
    rows = rows.withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    left = rows.withColumn("second", F.explode(F.sequence("part", F.col("parts") - 1))).withColumnRenamed("part", "first")
    right = rows.withColumn("first", F.explode(F.sequence(F.lit(0).cast("long"), "part"))).withColumnRenamed("part", "second")
    keys = ["slot", "value", "first", "second"]
    both = left.drop("parts").join(as_hub(right.drop("parts"), *keys), keys)
    once = (F.col("first") < F.col("second")) | (F.col("node") < F.col("hub"))
    both = both.where(once & (F.col("root") != F.col("hub_root")) & may_link())
    pair = [F.least("node", "hub").alias("node"), F.greatest("node", "hub").alias("hub")]
    return both.groupBy(*pair).agg(F.count("*").alias("agreed"))


def stored_shingles(texts: DataFrame) -> DataFrame:
    """The shingles of each text as ``node`` and ``runs``, written once for all comparisons."""

    def run(batches):
        for batch, part in slices(batches):
            packed = [s.tobytes() for s in shingles(part)]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(packed, pa.binary())], names=["node", "runs"])

    with batches_of(texts.sparkSession, BATCH_ROWS):
        return written(texts.mapInArrow(run, "node long, runs binary"), "near-duplicate-runs")


def links(runs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs whose aligned similarity reaches the threshold; ``runs`` has every text of them.

    They are written at once, in small batches: a row holds the shingles of two whole texts.
    """

    def verify(batches):
        for batch in batches:
            near = [
                similarity(np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)) >= SIMILAR
                for a, b in zip(batch.column("runs"), batch.column("hub_runs"))
            ]
            yield batch.select(["node", "hub"]).filter(pa.array(near, pa.bool_()))

    hub_runs = runs.select(F.col("node").alias("hub"), F.col("runs").alias("hub_runs"))
    both = pairs.join(runs, "node").join(hub_runs, "hub").select("node", "hub", "runs", "hub_runs")
    with batches_of(pairs.sparkSession, BATCH_ROWS):
        return written(both.mapInArrow(verify, "node long, hub long"), "near-duplicate-edges")


def joined_classes(roots: DataFrame, new: DataFrame) -> DataFrame:
    """``roots`` after the classes of each pair of ``new`` have become one."""
    # classes are joined, not their texts
    pairs = new.join(roots, "node").join(as_hub(roots), "hub").select(F.col("root").alias("node"), F.col("hub_root").alias("hub"))
    moved = components(pairs.distinct()).select(F.col("node").alias("root"), F.col("root").alias("least"))
    roots = roots.join(moved, "root", "left").select("node", F.coalesce("least", "root").alias("root"))
    return written(roots, "near-duplicate-roots")


def linked(texts: DataFrame, runs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The class of each text of ``pairs``, as ``node`` and ``root``.

    Of the pairs left apart by the hubs, each text's closest one is compared first. That joins
    most classes, and only pairs that are apart even then have to be compared as well.
    """
    members = pairs.select("node").union(pairs.select("hub")).distinct()
    roots = members.join(components(links(runs, plausible(texts, pairs))), "node", "left")
    roots = written(roots.withColumn("root", F.coalesce("root", "node")), "near-duplicate-roots")
    apart = written(pairs_apart(texts, roots), "near-duplicate-apart")
    either = apart.union(apart.select("hub", "node", "agreed"))
    closest = either.groupBy("node").agg(F.max(F.struct("agreed", "hub"))["hub"].alias("hub"))
    closest = closest.select(F.least("node", "hub").alias("node"), F.greatest("node", "hub").alias("hub")).distinct()
    closest = written(closest, "near-duplicate-closest")
    roots = joined_classes(roots, links(runs, closest))
    rest = apart.join(closest, ["node", "hub"], "left_anti").join(roots, "node").join(as_hub(roots), "hub")
    rest = rest.where("root != hub_root").select("node", "hub")
    return joined_classes(roots, links(runs, rest))


def components(edges: DataFrame) -> DataFrame:
    """The least node that each linked node is connected to, as ``node`` and ``root``.

    Every round gives each node the least root among its neighbours and then that root's own
    root, so long chains shorten by half or more.
    """
    both = edges.select("node", "hub").union(edges.select("hub", "node")).toDF("node", "other")
    both = written(both, "near-duplicate-links")
    roots = written(both.groupBy("node").agg(F.least("node", F.min("other")).alias("root")), "near-duplicate-roots")
    while True:
        seen = both.join(roots.withColumnRenamed("node", "other"), "other").groupBy("node").agg(F.min("root").alias("near"))
        nearer = roots.join(seen, "node").select("node", F.least("root", "near").alias("next"), "root")
        own = nearer.select(F.col("node").alias("next"), F.col("next").alias("further"))
        after = nearer.join(own, "next").select("node", F.least("next", "further").alias("root"), F.col("root").alias("old"))
        after = written(after, "near-duplicate-roots")
        if after.where("root != old").isEmpty():
            return after.select("node", "root")
        roots = after.select("node", "root")


def classes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: its key, ``node`` (a hash of its text) and ``class_id``.

    ``class_id`` is the least key of the documents that the text is linked to, directly or
    through others, equal texts included. Texts without words are alike only if equal, and
    so are null texts. Keys are whole numbers; a class in which all are null has a null id.
    """
    rows = docs.select(
        F.col(key).cast("long").alias("id"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
        F.xxhash64(text).alias("node"),
    )
    with batches_of(docs.sparkSession, BATCH_ROWS):
        texts = written(sketched(rows), "near-duplicate-sketches")
    pairs = written(candidates(texts), "near-duplicate-pairs")
    firsts = texts.select("node", "id")
    # of documents with equal texts, the first stands for all
    chosen = pairs.select("node").union(pairs.select("hub")).distinct().join(firsts, "node")
    single = rows.join(chosen, (rows["node"] == chosen["node"]) & rows["id"].eqNullSafe(chosen["id"]), "left_semi")
    roots = linked(texts, stored_shingles(single), pairs)
    joined = firsts.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = joined.groupBy("root").agg(F.min("id").alias("class_id"))
    named = joined.join(least, "root").select("node", "class_id")
    return rows.select("id", "node").join(named, "node").select(F.col("id").alias(key), "node", "class_id")


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The document of each class that has the least key, with all its columns.

    Rows that repeat a kept document's key and text are left out too, and so are all but one
    of the documents without a key in a class that has only those.
    """
    found = classes(docs, key, text)
    first = found.where(F.col(key).eqNullSafe(F.col("class_id"))).groupBy(key, "node").agg(F.count("*").alias("times"))
    first = first.select(F.col(key).alias("first"), "node", "times")
    packed = docs.select(F.struct("*").alias("row"), F.col(key).alias("key"), F.xxhash64(text).alias("own"))
    rows = packed.join(first, F.col("key").eqNullSafe(F.col("first")) & (F.col("own") == F.col("node")))
    repeated = rows.where("times > 1").dropDuplicates(["node"])
    return rows.where("times = 1").union(repeated).select("row.*")
