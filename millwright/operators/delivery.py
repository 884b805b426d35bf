"""Accounts for the messages of topics by their offsets: what is missing, doubled or sent again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTITION = ["topic", "kafka_partition"]


def missing_ranges(messages: DataFrame) -> DataFrame:
    """Offsets that never came, as ranges ``first_missing`` to ``last_missing`` per topic and partition.

    Only offsets next to a gap are put in order, so a partition of very many messages is
    spread over all tasks.
    """
    offsets = messages.select(*PARTITION, "kafka_offset").distinct()
    limits = offsets.groupBy(*PARTITION).agg(F.min("kafka_offset").alias("low"), F.max("kafka_offset").alias("high"))
    near = offsets.select(*PARTITION, (F.col("kafka_offset") + 1).alias("kafka_offset"), F.lit("first").alias("edge"))
    near = near.union(offsets.select(*PARTITION, F.col("kafka_offset") - 1, F.lit("last")))
    edges = near.join(offsets, [*PARTITION, "kafka_offset"], "left_anti").join(limits, PARTITION)
    edges = edges.filter(F.col("kafka_offset").between(F.col("low"), F.col("high")))
    following = Window.partitionBy(*PARTITION).orderBy("kafka_offset", "edge")
    ends = F.lead("kafka_offset").over(following)
    return (
        edges.select(*PARTITION, F.col("kafka_offset").alias("first_missing"), "edge", ends.alias("last_missing"))
        .filter("edge = 'first'")
        .drop("edge")
    )


def sent_again(messages: DataFrame) -> DataFrame:
    """Per topic and partition, messages equal to an earlier one in sender, key and value."""
    same = ["topic", "plant_id", "msg_key", "digest"]
    rows = messages.select(*PARTITION, "msg_id", "plant_id", "msg_key", F.sha2("value", 256).alias("digest"))
    totals = rows.groupBy(*PARTITION).agg(F.count("*").alias("n"))
    # of equal messages all but the first were sent again
    firsts = rows.groupBy(*same).agg(F.min_by("kafka_partition", "msg_id").alias("kafka_partition"))
    firsts = firsts.groupBy(*PARTITION).agg(F.count("*").alias("firsts"))
    resent = F.col("n") - F.coalesce("firsts", F.lit(0))
    return totals.join(firsts, PARTITION, "left").select(*PARTITION, resent.alias("resent"))


def delivery_report(messages: DataFrame, quarantined: DataFrame) -> DataFrame:
    """One row per topic and partition: messages received, missing, repeated, quarantined, sent again.

    ``quarantined`` holds the ``msg_id`` of messages that could not be taken in. Offsets before
    the first and after the last one received can't be judged.
    """
    per_offset = messages.groupBy(*PARTITION, "kafka_offset").agg(F.count("*").alias("copies"))
    offsets = per_offset.groupBy(*PARTITION).agg(
        F.sum("copies").alias("received"),
        F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"),
        F.count("*").alias("distinct_offsets"),
    )
    bad = messages.join(quarantined.select("msg_id"), "msg_id", "left_semi")
    bad = bad.groupBy(*PARTITION).agg(F.count("*").alias("quarantined"))
    return offsets.join(bad, PARTITION, "left").join(sent_again(messages), PARTITION).select(
        *PARTITION,
        "received",
        "first_offset",
        "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("distinct_offsets")).alias("missing"),
        (F.col("received") - F.col("distinct_offsets")).alias("repeated"),
        F.coalesce("quarantined", F.lit(0)).alias("quarantined"),
        "resent",
    )


# Offsets and repeats of the report, without the quarantine, in DuckDB SQL for the tests.
DELIVERY_SQL = """
WITH m AS (
    SELECT *, row_number() OVER (PARTITION BY topic, plant_id, msg_key, value ORDER BY msg_id) > 1 AS again
    FROM topic_messages
)
SELECT topic, kafka_partition, count(*), min(kafka_offset), max(kafka_offset),
       max(kafka_offset) - min(kafka_offset) + 1 - count(DISTINCT kafka_offset),
       count(*) - count(DISTINCT kafka_offset), count_if(again)
FROM m GROUP BY topic, kafka_partition
"""
