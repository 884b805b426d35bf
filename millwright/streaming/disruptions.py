"""Live disruption feed and its debouncing into reschedule triggers.

The feed interleaves breakdowns from the machine stream and rush escalations from the
material stream. The debounce keeps its per-plant state as data: every micro-batch adds
its disruptions to a day-partitioned log and replays the two-edged cooldown for each plant
it touched, from the plant's last reset point (a disruption two cooldowns after the one
before it) at or before its earliest new disruption. Late rows are therefore placed where
they belong, the replay reads only the days it needs, and the firings in force always
equal the batch definition over everything seen so far, including the final flush.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millwright.functions.sequence import previous_row
from millwright.functions.time import utc_day
from millwright.operators import disruptions as D
from millwright.session import ensure_checkpoint_dir, path_exists
from millwright.streaming.sources import write_batch


def disruption_stream(machine_stream: DataFrame, material_stream: DataFrame) -> DataFrame:
    """Breakdowns and rush escalations of both streams as one stream."""
    return D.detect_disruptions(machine_stream, material_stream)


def arriving_since(stream: DataFrame, started_at: dt.datetime) -> DataFrame:
    """The rows of a log's stream that were stored at ``started_at`` (a time with its zone) or later.

    A feed that starts with today's data skips the history this way. The time must stay the
    same when the feed restarts: its checkpoint then tells which of these rows were read.
    """
    return stream.filter(F.col("ingested_at") >= F.lit(started_at))


def start_disruption_feed(
    feed: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Appends the feed to a Parquet sink, exactly once across restarts."""
    return (
        feed.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "8 seconds"}))
        .start(sink)
    )


TRIGGERS = "plant_id long, fired_at timestamp, events long, triggered_by string, trigger_detail string"
# Look-back steps, in days, when searching for a plant's last reset point; None is all.
LOOKBACK_DAYS = (1, 4, 16, 64, None)
#: Seconds of a time before any event, for plants replayed from their beginning.
FROM_START = -10_000_000_000


def replay_starts(log: DataFrame, first_new: DataFrame, cooldown_seconds: int) -> DataFrame:
    """Per touched plant, where its replay must begin: the latest reset point at or before
    its earliest new disruption, as (start, start_day); NULL start means from the beginning.

    A reset point is a disruption at least two cooldowns after the plant's previous one;
    the cooldown state is empty there, so a replay from it reproduces everything after.
    The search widens its look-back step by step and reads only the day partitions needed.
    """
    c2 = 2 * cooldown_seconds
    order = ["event_time", "src", "seq"]
    found = None
    pending = first_new
    for days in LOOKBACK_DAYS:
        w = log.join(pending, "plant_id")
        w = w.filter(F.col("event_time") <= F.col("t_new"))
        if days is not None:
            low = pending.agg(F.date_sub(utc_day(F.min("t_new")), days)).first()[0]
            w = w.filter((F.col("day") >= F.lit(low)) & (F.col("event_time") >= F.col("t_new") - F.expr(f"INTERVAL {days} DAYS")))
        w = w.withColumn("src", F.when(F.col("source") == "machine", 0).otherwise(1))
        w = previous_row(w.select("plant_id", *order), ["plant_id"], order, ["event_time"])
        gap = F.unix_seconds("event_time") - F.unix_seconds("prev_event_time")
        is_reset = (gap >= F.lit(c2)) if days is not None else (F.col("prev_event_time").isNull() | (gap >= F.lit(c2)))
        hits = (
            w.filter(is_reset)
            .groupBy("plant_id")
            .agg(F.max(F.struct(*order)).alias("start"))
        )
        if days is None:
            hits = pending.select("plant_id").join(hits, "plant_id", "left")
        # each step reads the previous one's result, so lineage is cut to keep plans small
        hits = hits.checkpoint()
        found = hits if found is None else found.unionByName(hits)
        pending = pending.join(hits.select("plant_id"), "plant_id", "left_anti").checkpoint()
        if pending.isEmpty():
            break
    return found.select(
        "plant_id", "start", F.coalesce(F.col("start.event_time"), F.timestamp_seconds(F.lit(FROM_START))).alias("start_time")
    )


def debounce_batch(
    batch: DataFrame, batch_id: int, out: str, cooldown_seconds: int
) -> DataFrame:
    """Adds a micro-batch to the stored log and replays the touched plants from their last
    reset point; returns the replayed firings. A batch without disruptions changes nothing."""
    spark = batch.sparkSession
    ensure_checkpoint_dir(spark)
    if batch.isEmpty():
        return spark.createDataFrame([], D.debounce(batch, cooldown_seconds).schema)
    write_batch(batch.withColumn("day", utc_day(F.col("event_time"))), f"{out}/disruptions", batch_id, ("day",))
    log = spark.read.parquet(f"{out}/disruptions").filter(F.col("batch_id") <= batch_id)
    first_new = batch.groupBy("plant_id").agg(F.min("event_time").alias("t_new"))
    starts = replay_starts(log, first_new, cooldown_seconds).checkpoint()
    low = starts.agg(utc_day(F.min("start_time"))).first()[0]
    region = log.filter(F.col("day") >= F.lit(low))
    ord_ = F.struct("event_time", F.when(F.col("source") == "machine", 0).otherwise(1), "seq")
    events = region.join(starts, "plant_id").filter(F.col("start").isNull() | (ord_ >= F.col("start")))
    fired = D.debounce(events.select(*D.DISRUPTION_COLUMNS), cooldown_seconds)
    write_batch(fired, f"{out}/firings", batch_id)
    write_batch(starts.select("plant_id", "start_time"), f"{out}/replays", batch_id)
    return fired


def start_debounce(
    feed: DataFrame,
    out: str,
    checkpoint: str,
    cooldown_seconds: int = D.DEFAULT_COOLDOWN_SECONDS,
    trigger: dict | None = None,
) -> StreamingQuery:
    return (
        feed.writeStream.foreachBatch(lambda df, i: debounce_batch(df, i, out, cooldown_seconds))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "8 seconds"}))
        .start()
    )


def current_triggers(spark: SparkSession, out: str) -> DataFrame:
    """The triggers in force: a firing stands until a later replay of its plant starts at or
    before its time."""
    if not path_exists(spark, f"{out}/firings"):
        return spark.createDataFrame([], TRIGGERS)
    f = spark.read.parquet(f"{out}/firings")
    r = spark.read.parquet(f"{out}/replays")
    later = Window.partitionBy("plant_id").orderBy(F.col("batch_id").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    limits = r.select("plant_id", "batch_id", F.min("start_time").over(later).alias("_until"))
    valid = f.join(limits, ["plant_id", "batch_id"]).filter(
        F.col("_until").isNull() | (F.col("fired_at") < F.col("_until"))
    )
    return valid.drop("batch_id", "_until")
