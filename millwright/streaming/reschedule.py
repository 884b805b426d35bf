"""Rescheduling driven by the live disruption feed.

Each micro-batch debounces its plants' disruptions; a plant with a new trigger gets a new
schedule computed from its current histories and published as update rows stamped with
the trigger. The solve time is the trigger's firing time, so a replayed batch produces
the same rows. A failed solve is recorded as a status row and never stops the stream.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millwright.operators import disruptions as D
from millwright.operators import scheduling as S
from millwright.plans import rescheduling as RS
from millwright.session import path_exists
from millwright.sources.tables import PlantTables, Tables
from millwright.streaming.disruptions import debounce_batch
from millwright.streaming.sources import write_batch

log = logging.getLogger(__name__)


def new_triggers(fired: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """Firings not seen in an earlier replay; ``newest`` marks the latest one of each plant."""
    if earlier is not None:
        fired = fired.join(earlier.select("plant_id", "fired_at"), ["plant_id", "fired_at"], "left_anti")
    latest = fired.groupBy("plant_id").agg(F.max("fired_at").alias("_latest"))
    new = fired.join(latest, "plant_id").withColumn("newest", F.col("fired_at") == F.col("_latest"))
    return new.select("plant_id", "fired_at", "triggered_by", "trigger_detail", "newest")


def earlier_firings(spark: SparkSession, out: str, batch_id: int) -> DataFrame | None:
    if not path_exists(spark, f"{out}/firings"):
        return None
    return spark.read.parquet(f"{out}/firings").filter(F.col("batch_id") < batch_id)


def reschedule_batch(
    batch: DataFrame,
    batch_id: int,
    out: str,
    tables: Tables,
    minutes: S.TypeMinutes,
    cooldown_seconds: int,
) -> None:
    """Debounces a micro-batch and solves each plant that has a new trigger.

    A plant's newest trigger is solved; earlier ones of the same batch are recorded as
    ``superseded``, since one schedule answers them all.
    """
    spark = batch.sparkSession
    if batch.isEmpty():
        return
    trig = inputs = None
    try:
        fired = debounce_batch(batch, batch_id, out, cooldown_seconds)
        trig = new_triggers(fired, earlier_firings(spark, out, batch_id)).cache()
        newest = trig.filter("newest")
        inputs = RS.solve_inputs(PlantTables(tables, newest.select("plant_id")), minutes)
        schedule, status, _ = RS.reschedule(inputs)
        rows = schedule.join(newest, "plant_id").select(
            "plant_id",
            "order_id",
            "machine_id",
            "end_minutes",
            "tardy_minutes",
            "triggered_by",
            F.nullif(F.col("trigger_detail"), F.lit("")).alias("trigger_detail"),
            F.col("fired_at").alias("solved_at"),
        )
        write_batch(rows, f"{out}/schedule_updates", batch_id)
        solved = newest.join(status.select("plant_id", "status"), "plant_id", "left")
        outcome = solved.select("plant_id", "fired_at", F.coalesce("status", F.lit("no_orders")).alias("status"))
        older = trig.filter("not newest").select("plant_id", "fired_at", F.lit("superseded").alias("status"))
        write_batch(outcome.unionByName(older), f"{out}/solve_status", batch_id)
    except Exception as e:  # a failed solve is recorded, the stream goes on
        log.warning("solve for batch %s failed: %s", batch_id, e)
        failed = trig if trig is not None else batch.select("plant_id", F.col("event_time").alias("fired_at"))
        write_batch(failed.select("plant_id", "fired_at", F.lit("failed").alias("status")), f"{out}/solve_status", batch_id)
    finally:
        if inputs is not None:
            inputs.release()
        if trig is not None:
            trig.unpersist()


def start_rescheduling(
    feed: DataFrame,
    tables: Tables,
    out: str,
    checkpoint: str,
    minutes: S.TypeMinutes,
    cooldown_seconds: int = D.DEFAULT_COOLDOWN_SECONDS,
    trigger: dict | None = None,
) -> StreamingQuery:
    run: Callable[[DataFrame, int], None] = lambda df, i: reschedule_batch(
        df, i, out, tables, minutes, cooldown_seconds
    )
    return (
        feed.writeStream.foreachBatch(run)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "8 seconds"}))
        .start()
    )
