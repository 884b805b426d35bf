"""Benchmark decontamination: finds windows of benchmark words inside training texts.

The hashes of all benchmark windows form a table that every task holds. Each window of a
training text is looked up there by its hash, and a hit counts once the words are equal too.
All of it runs on built-in column functions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.llm.batches import spare_name

#: Runs of digits, ASCII letters in lower case and all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 10
#: Up to this many windows (about 200 MB) are sent to every executor; more are shuffled.
BROADCAST_WINDOWS = 500_000


def words(text: str | Column) -> Column:
    """Words of a text, with A to Z in lower case; null has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))


def benchmark_windows(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """Distinct windows of the items with their hash and the items' ids.

    An item with fewer words than a window is one window; an item without words has none.
    """
    found = (
        benchmark.select(F.col(item).alias("item"), words(F.col(text)).alias("w"))
        .where(F.size("w") > 0)
        .select("item", "w", F.explode(F.sequence(F.lit(1), F.greatest(F.size("w") - WINDOW + 1, F.lit(1)))).alias("i"))
        .select("item", F.slice("w", F.col("i"), F.lit(WINDOW)).alias("window"))
    )
    return found.groupBy("window").agg(F.collect_set("item").alias("items")).withColumn("hash", F.xxhash64("window"))


def scan(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Words of each text that lie in an occurrence of a benchmark window, and the items found.

    Returns the key, a hash of the text, ``n_words``, ``hits`` (first word and length of each
    occurrence) and ``items`` (null ids left out). A null or empty text has no words. Rows that
    repeat both key and text are reported once.
    """
    windows = benchmark_windows(benchmark)
    # one row for each window length, of which there are at most WINDOW
    lengths = windows.groupBy(F.size("window").alias("size")).agg(F.count("*").alias("windows")).collect()
    if sum(r.windows for r in lengths) <= BROADCAST_WINDOWS:
        windows = F.broadcast(windows)
    each = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), words(F.col(text)).alias("w"))
    each = each.select("key", "text_hash", F.size("w").alias("n"), "w", F.posexplode_outer("w").alias("at", "word"))
    own = [F.slice("w", F.col("at") + 1, F.lit(r.size)) for r in lengths] or [F.array().cast("array<string>")]
    if len(own) > 1:
        each = each.select("key", "text_hash", "n", "at", F.explode(F.array(*own)).alias("own"))
    else:
        each = each.select("key", "text_hash", "n", "at", own[0].alias("own"))
    same = (F.xxhash64("own") == F.col("hash")) & (F.col("own") == F.col("window"))
    found = each.join(windows, same, "left").where("window is not null or coalesce(at, 0) = 0")
    hit = F.when(F.col("window").isNotNull(), F.struct(F.col("at").alias("start"), F.size("window").alias("size")))
    return (
        found.select("key", "text_hash", "n", hit.alias("hit"), "items")
        .groupBy("key", "text_hash")
        .agg(
            F.max("n").cast("long").alias("n_words"),
            F.collect_set("hit").alias("hits"),
            F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
        )
        .withColumnRenamed("key", key)
    )


def words_hit(hits: str = "hits") -> Column:
    """Number of different words inside the occurrences."""
    places = F.transform(hits, lambda h: F.sequence(h["start"], h["start"] + h["size"] - 1))
    return F.size(F.array_distinct(F.flatten(places))).cast("long")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents in which no benchmark window occurs, with all their columns."""
    own = spare_name(docs, "text_hash")
    keyed = docs.withColumn(own, F.xxhash64(text))
    found = scan(docs.select(F.xxhash64(text).alias("of_text"), F.col(text).alias("text")), benchmark, "of_text")
    leaked = found.where(F.size("hits") > 0).select(F.col("of_text").alias(own))
    return keyed.join(leaked, own, "left_anti").select(*docs.columns)
