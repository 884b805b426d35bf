"""Resharding by minimum-cost flow: new shard capacities are met by moving the fewest bytes.

Shard sizes alone decide how many bytes each old shard keeps and passes on. The documents
of a shard then stand in a fixed order, and each stretch of bytes goes to its new shard.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.session import ensure_checkpoint_dir

#: Documents of an old shard are placed in blocks of about this many.
BLOCK_ROWS = 5000


def equal_capacities(total: int, shards: int) -> list[int]:
    return [total * (i + 1) // shards - total * i // shards for i in range(shards)]


def fewest_moves(sizes: dict[int, int], capacities: list[int]) -> list[tuple[int, int, int]]:
    """(old shard, new shard, bytes) with the fewest bytes leaving a shard of the same number.

    In the network, bytes stay in their shard for nothing, or reach any other one through a
    node that all shards share, at a cost of one each. The free ways are the shortest and are
    filled first. What is left can only take the shared node, and no byte gains by giving up a
    free way, so the flow has least cost. It is then read as transfers between shards, at most
    one more than there are shards. Capacities must add up to the sizes.
    """
    kept = {o: min(b, capacities[o]) if 0 <= o < len(capacities) else 0 for o, b in sizes.items()}
    moves = [(o, o, b) for o, b in kept.items() if b]
    room = ((n, c - kept.get(n, 0)) for n, c in enumerate(capacities) if c > kept.get(n, 0))
    new, free = None, 0
    for old, size in sizes.items():
        left = size - kept[old]
        while left:
            if not free:
                new, free = next(room)
            moved = min(left, free)
            moves.append((old, new, moved))
            left, free = left - moved, free - moved
    return moves


def text_bytes(text: str | Column) -> Column:
    """What a document counts for: its text in UTF-8 and one byte more."""
    return (F.octet_length(F.coalesce(text, F.lit(""))) + 1).cast("long")


def reshard(docs: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """Places documents with a ``size`` and an ``old_shard`` into ``shards`` of equal bytes.

    Adds ``shard`` and ``slot``, which counts from 0 in each shard; columns already named so are
    replaced. Sizes differ from equal
    ones by no more than the documents that lie on a border. Rows may repeat and keys may be
    null: each row takes a slot of its own. An old shard must have a number; an empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    kept = F.struct(*(c for c in docs.columns if c not in ("shard", "slot"))).alias("row")
    docs = docs.select(kept, F.col(key).alias("key"), "size", "old_shard")
    docs = docs.checkpoint()  # narrow rows that are read three times and must not change
    totals = docs.groupBy("old_shard").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()
    sizes = {r.old_shard: r.bytes for r in totals}
    moves, stretches = fewest_moves(sizes, equal_capacities(sum(sizes.values()), shards)), []
    past = dict.fromkeys(sizes, 0)
    for old, new, moved in moves:
        stretches.append((old, new, past[old], past[old] + moved))
        past[old] += moved

    # large documents first, so that borders fall on small ones where they can
    per_size = 1 + max([r.rows for r in totals], default=0) // BLOCK_ROWS
    block = (64 - F.floor(F.log2("size"))) * per_size + F.pmod(F.xxhash64("key"), F.lit(per_size))
    order = [F.xxhash64("key"), F.col("key"), F.col("size")]
    placed = docs.withColumn("block", block.cast("long"))
    inside = Window.partitionBy("old_shard", "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("old_shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("old_shard", "block").agg(F.sum("size").alias("bytes"))
    starts = starts.select("old_shard", "block", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("start"))
    # one row for each pair of shards that bytes move between
    targets = spark.createDataFrame(stretches, "old_shard int, shard int, first long, past long")
    middle = F.col("start") + F.col("within") - F.ceil(F.col("size") / 2)
    assigned = (
        placed.withColumn("within", F.sum("size").over(inside))
        .join(starts, ["old_shard", "block"])
        .withColumn("middle", middle)
        .join(F.broadcast(targets), "old_shard")
        .where("middle >= first and middle < past")
        .drop("start", "middle", "first", "past")
    )
    assigned = assigned.checkpoint()
    earlier = Window.partitionBy("shard").orderBy("old_shard", "block").rowsBetween(Window.unboundedPreceding, -1)
    counts = assigned.groupBy("shard", "old_shard", "block").agg(F.count("*").alias("rows"))
    counts = counts.select("shard", "old_shard", "block", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("taken"))
    number = F.row_number().over(Window.partitionBy("shard", "old_shard", "block").orderBy("within", *order))
    return (
        assigned.withColumn("number", number)
        .join(counts, ["shard", "old_shard", "block"])
        .withColumn("slot", F.col("taken") + F.col("number") - 1)
        .select("row.*", "shard", "slot")
    )


class Rewritten(NamedTuple):
    written: list[int]
    emptied: list[int]


def rewrite_shards(docs: DataFrame, placed: DataFrame, path: str, key: str = "doc_id") -> Rewritten:
    """Writes the shards whose documents changed as ``shard=N`` folders of a new table at ``path``.

    Returns the numbers of the shards written and of those that lost all their documents: the
    old files of both are out of date. Other shards aren't written; their files stay valid.
    ``key`` must name each document. Its ``slot`` is stored with it if it has one.
    """
    kinds = placed.groupBy("old_shard", "shard").agg(F.count("*").alias("rows")).select("old_shard", "shard").collect()
    changed = {n for r in kinds if r.shard != r.old_shard for n in r}
    filled = {r.shard for r in kinds}
    numbers = sorted(changed & filled)
    place = [c for c in ("slot", "shard") if c in placed.columns]
    rows = docs.join(placed.where(F.col("shard").isin(numbers)).select(key, *place), key)
    rows.write.partitionBy("shard").parquet(path)
    return Rewritten(numbers, sorted(changed - filled))
