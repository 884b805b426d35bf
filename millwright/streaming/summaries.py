"""Dashboard summaries kept fresh from the history tables read as streams.

A refresh stores only what changed: how many machines or orders each status won or lost, and
what was added to each batch of schedule rows. The summary is the sum of these changes. The
latest report of every machine and order is kept as state, so a late row with an older event
time changes nothing and no row is dropped.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millwright.session import path_exists
from millwright.streaming.sources import write_batch

SUMMARY_COLUMNS = ["report", "plant_id", "status", "solved_at", "cnt", "total_tardy"]
CHANGES = "report string, plant_id long, status string, solved_at timestamp, cnt long, total_tardy long, batch_id long"
REFRESH = {"processingTime": "8 seconds"}
#: The machines or orders of a plant are spread over so many groups of state.
GROUPS = 16
#: After so many refreshes the changes so far are added up, so that readers need not.
REFRESHES_PER_TOTAL = 100


def _changes(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """How the counts per status change with new reports of some machines or orders."""
    known, changes = json.loads(state.get[0]) if state.exists else {}, Counter()
    for frame in frames:
        for entity, at, seq, status in zip(*(frame[c].tolist() for c in ("entity", "at", "seq", "status"))):
            before = known.get(entity)
            if before is None or [at, seq] > before[:2]:
                changes[status] += 1
                if before is not None:
                    changes[before[2]] -= 1
                known[entity] = [at, seq, status]
    state.update((json.dumps(known),))
    changed = [(int(key[0]), status, n) for status, n in changes.items() if n]
    if changed:
        yield pd.DataFrame(changed, columns=["plant_id", "status", "cnt"])


def status_changes(stream: DataFrame, entity: str) -> DataFrame:
    """Stream of (plant_id, status, cnt): entities won or lost by a status since the last refresh."""
    rows = stream.select(
        "plant_id",
        F.pmod(F.xxhash64(entity), F.lit(GROUPS)).alias("part"),
        F.col(entity).alias("entity"),
        F.unix_micros("event_time").alias("at"),
        "seq",
        "status",
    )
    return rows.groupBy("plant_id", "part").applyInPandasWithState(
        _changes, "plant_id long, status string, cnt long", "latest string", "append", "NoTimeout"
    )


def _summed(changes: DataFrame) -> DataFrame:
    keys = ["report", "plant_id", "status", "solved_at"]
    sums = changes.groupBy(*keys).agg(F.sum("cnt").alias("cnt"), F.sum("total_tardy").alias("total_tardy"))
    return sums.filter("cnt != 0").select(*SUMMARY_COLUMNS)


def summary(spark: SparkSession, out: str, name: str, upto: int | None = None) -> DataFrame:
    """One report after its refresh ``upto``, or as it is now: its last total and the changes since."""
    if not path_exists(spark, f"{out}/{name}"):
        return _summed(spark.createDataFrame([], CHANGES))
    changes = spark.read.schema(CHANGES).parquet(f"{out}/{name}")
    if upto is not None:
        changes = changes.filter(F.col("batch_id") <= upto)
    if path_exists(spark, f"{out}/{name}-totals"):
        totals = spark.read.schema(CHANGES).parquet(f"{out}/{name}-totals")
        last = totals.filter(F.col("batch_id") < (1 << 62 if upto is None else upto)).agg(F.max("batch_id")).first()[0]
        if last is not None:
            totals = totals.filter(F.col("batch_id") == last)
            changes = changes.filter(F.col("batch_id") > last).unionByName(totals)
    return _summed(changes)


def start_live_summaries(
    machine_stream: DataFrame,
    order_stream: DataFrame,
    schedule_stream: DataFrame,
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Starts one stream per report; each refresh stores its changes."""
    no_time, no_sum = F.lit(None).cast("timestamp").alias("solved_at"), F.lit(None).cast("long").alias("total_tardy")
    parts = {
        "machines": status_changes(machine_stream, "machine_id").select("plant_id", "status", no_time, "cnt", no_sum),
        "orders": status_changes(order_stream, "order_id").select("plant_id", "status", no_time, "cnt", no_sum),
        "trend": schedule_stream.select(
            "plant_id",
            F.lit(None).cast("string").alias("status"),
            "solved_at",
            F.lit(1).cast("long").alias("cnt"),
            F.col("tardy_minutes").cast("long").alias("total_tardy"),
        ),
    }
    queries = []
    for name, changes in parts.items():

        def refresh(df: DataFrame, batch_id: int, name=name) -> None:
            write_batch(_summed(df.withColumn("report", F.lit(name))), f"{out}/{name}", batch_id)
            if batch_id and batch_id % REFRESHES_PER_TOTAL == 0:
                write_batch(summary(df.sparkSession, out, name, batch_id), f"{out}/{name}-totals", batch_id)

        queries.append(
            changes.writeStream.foreachBatch(refresh)
            .option("checkpointLocation", f"{checkpoint}/{name}")
            .trigger(**(trigger or REFRESH))
            .start()
        )
    return queries


def latest_summaries(spark: SparkSession, out: str) -> DataFrame:
    """All three reports as they are now."""
    machines, orders, trend = (summary(spark, out, name) for name in ("machines", "orders", "trend"))
    return machines.unionByName(orders).unionByName(trend)
