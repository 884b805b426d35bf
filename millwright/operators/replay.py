"""Solves every past reschedule trigger from its plant's state at that moment.

Each plant's history is cut into UTC days that are replayed on their own, by as many tasks as
there are days with triggers. A day starts from the state carried into it: machines, orders
still open with their due dates, and the plant's clock. A task reads its rows in time order
and keeps only that state.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.lookups import priority_rank, priority_weight
from millwright.functions.time import utc_day
from millwright.operators import scheduling as S
from millwright.operators.plant import DUE, MACHINE, ORDER, Plant
from millwright.operators.state import OPEN_STATUSES

#: More kinds of rows; at equal times a trigger comes after all else.
CLOCK, TRIGGER = DUE + 1, DUE + 2
#: Stands for an announcement without a due date.
NO_DATE = -(10**6)
OUTCOME = (
    "plant_id long, fired_us long, triggered_by string, trigger_detail string, "
    "status string, orders long, objective long"
)


def _rows(df: DataFrame, kind: int, entity: str, at: str = "event_time", **fields: Column) -> DataFrame:
    """Rows of one kind in the common layout of a replay."""
    types = {"seq": "long", "status": "string", "rank": "int", "weight": "int", "value": "long"}
    columns = {"seq": F.col("seq"), **fields}
    return df.filter(F.col(at).isNotNull()).select(
        "plant_id",
        utc_day(F.col(at)).alias("day"),
        F.unix_micros(at).alias("t"),
        F.lit(kind).alias("kind"),
        F.col(entity).alias("entity"),
        *[columns.get(name, F.lit(None)).cast(kind_).alias(name) for name, kind_ in types.items()],
    )


def carried(events: DataFrame, trigger_days: DataFrame) -> DataFrame:
    """The latest row of each entity before each day on which its plant has a trigger."""
    order = F.struct("t", "seq")
    daily = events.groupBy("plant_id", "kind", "entity", "day").agg(
        F.max_by(F.struct("t", "seq", "status", "rank", "weight"), order).alias("last"),
        F.max_by("value", F.when(F.col("value").isNotNull(), order)).alias("value"),
    )
    clock = events.groupBy("plant_id", "day").agg(F.max("t").alias("t")).select(
        "plant_id",
        F.lit(CLOCK).alias("kind"),
        F.lit("").alias("entity"),
        "day",
        F.struct("t", *[F.lit(None).alias(c) for c in ("seq", "status", "rank", "weight")])
        .cast(daily.schema["last"].dataType)
        .alias("last"),
        F.lit(None).cast("long").alias("value"),
    )
    by_day = Window.partitionBy("plant_id", "kind", "entity").orderBy("day")
    spans = daily.unionByName(clock).select(
        "*",
        F.last("value", ignorenulls=True).over(by_day).alias("known"),
        F.lead("day").over(by_day).alias("next_day"),
    )
    still_open = (F.col("kind") != ORDER) | F.col("last.status").isin(*OPEN_STATUSES)
    # a due date is of use until the order's last report, or for good while that leaves it open
    ends = daily.filter(F.col("kind") == ORDER).groupBy("plant_id", "entity").agg(
        F.max_by(F.when(~F.col("last.status").isin(*OPEN_STATUSES), F.col("day")), "day").alias("end"),
        F.lit(DUE).alias("kind"),
        F.lit(True).alias("reported"),
    )
    spans = spans.filter(still_open).join(ends, ["plant_id", "kind", "entity"], "left")
    spans = spans.filter((F.col("kind") != DUE) | F.col("reported"))
    last_day = F.least("next_day", "end")
    days = F.filter("days", lambda d: (d > F.col("day")) & (last_day.isNull() | (d <= last_day)))
    return spans.join(trigger_days, "plant_id").select(
        "plant_id", F.explode(days).alias("day"), "last.t", "kind", "entity",
        "last.seq", "last.status", "last.rank", "last.weight", F.col("known").alias("value"),
    )


def _replay(untyped_minutes: int | None, cap: int, horizon: int):
    """A ``mapInPandas`` function over rows sorted by plant, day, time, kind and ``seq``."""

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = plant = None
        for pdf in batches:
            out = []
            values = [None if pd.isna(v) else int(v) for v in pdf["value"]]
            columns = [pdf[c] for c in ("plant_id", "day", "t", "kind", "entity", "seq", "status", "rank", "weight")]
            for plant_id, day, t, kind, entity, seq, status, rank, weight, value in zip(*columns, values):
                if (plant_id, day) != key:
                    key, plant = (plant_id, day), Plant(cap, horizon, untyped_minutes)
                if kind == CLOCK:
                    plant.now = max(plant.now, t)
                elif kind != TRIGGER:
                    plant.see(kind, entity, t, seq, status, rank, weight, None if value == NO_DATE else value)
                else:
                    out.append((plant_id, t, status, entity, *plant.outcome()[:3]))
            frame = pd.DataFrame(out, columns=[c.split()[0] for c in OUTCOME.split(", ")])
            yield frame.astype({"orders": "Int64", "objective": "Int64"})

    return run


def replay_solves(
    triggers: DataFrame,
    machine_log: DataFrame,
    order_log: DataFrame,
    material_log: DataFrame,
    minutes: S.TypeMinutes,
    cap: int = S.DEFAULT_CAP,
    horizon: int = S.DEFAULT_HORIZON,
) -> DataFrame:
    """One row per trigger: status, orders and objective of the solve at its ``fired_at``.

    A solve sees the rows with an ``event_time`` up to then, whenever they were stored.
    A solve that fails has the status ``failed``.
    """
    types = machine_log.select(F.lit(None).alias("plant_id"), F.lit(None).alias("machine_id"), "type").distinct()
    jobs = S.machine_job_durations(minutes.joined(types), F.col("type_minutes")).select("type", "job_minutes")
    untyped = jobs.filter(F.col("type").isNull()).first()
    machines = machine_log.join(jobs, "type", "left")
    due = F.coalesce(F.unix_date("due_date"), F.lit(NO_DATE))
    priority = F.col("priority")
    events = functools.reduce(
        DataFrame.unionByName,
        [
            _rows(machines, MACHINE, "machine_id", status=F.col("status"), value=F.col("job_minutes")),
            _rows(
                order_log, ORDER, "order_id",
                status=F.col("status"), rank=priority_rank(priority), weight=priority_weight(priority),
            ),
            _rows(material_log, DUE, "order_id", value=due),
        ],
    )
    fired = _rows(triggers, TRIGGER, "trigger_detail", "fired_at", seq=F.lit(0), status=F.col("triggered_by"))
    trigger_days = fired.groupBy("plant_id").agg(F.collect_set("day").alias("days"))
    that_day = events.join(fired.select("plant_id", "day").distinct(), ["plant_id", "day"], "left_semi")
    rows = that_day.unionByName(carried(events, trigger_days)).unionByName(fired)
    n = int(triggers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    solved = (
        rows.repartition(n, "plant_id", "day")
        .sortWithinPartitions("plant_id", "day", "t", "kind", "seq")
        .withColumn("day", F.unix_date("day"))
        .mapInPandas(_replay(untyped and untyped["job_minutes"], cap, horizon), OUTCOME)
    )
    return solved.select(
        "plant_id", F.timestamp_micros("fired_us").alias("fired_at"), "triggered_by", "trigger_detail",
        "status", "orders", "objective",
    )
