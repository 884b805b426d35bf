"""Dashboard reports: status summaries, machine list, tardiness trend, KPIs and audits.

Counts over current state are two-level aggregates (per entity, then per plant), so a
plant with many machines is still reduced on the map side. Per-plant top-k lists use a
``row_number`` filter, which Spark plans as a partial group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.labels import machine_label, status_label, type_label
from millwright.operators.state import (
    CURRENT_MACHINES_SQL,
    CURRENT_ORDERS_SQL,
    LATEST_DUE_DATES_SQL,
    OPEN_ORDERS_SQL,
    REFERENCE_NOW_SQL,
)


def status_summary(current: DataFrame) -> DataFrame:
    """Entities per (plant_id, status) as ``cnt``, ordered by plant and status."""
    return (
        current.groupBy("plant_id", "status")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .orderBy("plant_id", "status")
    )


def machine_status_list(current: DataFrame) -> DataFrame:
    """Every machine with its current status and type, ordered by plant and machine id."""
    return current.select("plant_id", "machine_id", "status", "type").orderBy(
        "plant_id", "machine_id"
    )


def tardiness_trend(schedule_history: DataFrame) -> DataFrame:
    """Per batch (plant_id, solved_at): unweighted total tardiness and number of stored rows."""
    return (
        schedule_history.groupBy("plant_id", "solved_at")
        .agg(
            F.sum(F.col("tardy_minutes").cast("long")).alias("total_tardy"),
            F.count(F.lit(1)).alias("orders_in_batch"),
        )
        .orderBy("plant_id", "solved_at")
    )


def numbered_batches(trend: DataFrame) -> DataFrame:
    """Numbers each plant's batches 1..n by solve time."""
    w = Window.partitionBy("plant_id").orderBy("solved_at")
    return trend.select(
        "plant_id",
        "solved_at",
        F.row_number().over(w).cast("int").alias("batch_no"),
        "total_tardy",
        "orders_in_batch",
    )


PUBLISHED_FIELDS = [
    "order_id",
    "machine_id",
    "end_minutes",
    "tardy_minutes",
    "triggered_by",
    "trigger_detail",
    "solved_at",
]


def recent_reschedules(schedule_history: DataFrame, limit: int = 25) -> DataFrame:
    """Each plant's newest ``limit`` schedule rows (solved_at desc, order_id, seq)."""
    w = Window.partitionBy("plant_id").orderBy(
        F.col("solved_at").desc(), F.col("order_id"), F.col("seq")
    )
    return (
        schedule_history.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") <= limit)
        .select("plant_id", "seq", *PUBLISHED_FIELDS)
    )


def _distinct_per_plant(df: DataFrame, key: str, name: str) -> DataFrame:
    per_entity = df.select("plant_id", key).distinct()
    return per_entity.groupBy("plant_id").agg(F.count(F.lit(1)).alias(name))


def dashboard_kpis(
    machine_history: DataFrame, order_history: DataFrame, schedule_history: DataFrame
) -> DataFrame:
    """Headline figures per plant: machines, orders, batches and the latest batch's figures."""
    trend = schedule_history.groupBy("plant_id", "solved_at").agg(
        F.sum(F.col("tardy_minutes").cast("long")).alias("total_tardy"),
        F.count(F.lit(1)).alias("orders_in_batch"),
    )
    batches = trend.groupBy("plant_id").agg(
        F.count(F.lit(1)).alias("batches"),
        F.max_by("total_tardy", "solved_at").alias("last_batch_tardy"),
        F.max_by("orders_in_batch", "solved_at").alias("last_batch_orders"),
    )
    out = (
        _distinct_per_plant(machine_history, "machine_id", "machines_total")
        .join(_distinct_per_plant(order_history, "order_id", "orders_total"), "plant_id", "full")
        .join(batches, "plant_id", "full")
    )
    return out.select(
        "plant_id",
        F.coalesce("machines_total", F.lit(0)).cast("long").alias("machines_total"),
        F.coalesce("orders_total", F.lit(0)).cast("long").alias("orders_total"),
        F.coalesce("batches", F.lit(0)).cast("long").alias("batches"),
        F.col("last_batch_tardy").cast("long").alias("last_batch_tardy"),
        F.col("last_batch_orders").cast("long").alias("last_batch_orders"),
    )


def plant_state_snapshot(
    now: DataFrame, machines: DataFrame, open_: DataFrame, due_dates: DataFrame
) -> DataFrame:
    """Per plant: clock, machines free and down, open and rush orders, due-date coverage."""
    m = machines.groupBy("plant_id").agg(
        F.count_if(F.col("status") != "down").alias("machines_available"),
        F.count_if(F.col("status") == "down").alias("machines_down"),
    )
    o = (
        open_.join(
            due_dates.select("plant_id", "order_id", F.lit(True).alias("_has_due")),
            ["plant_id", "order_id"],
            "left",
        )
        .groupBy("plant_id")
        .agg(
            F.count(F.lit(1)).alias("open_orders"),
            F.count_if(F.col("priority") == "rush").alias("open_rush"),
            F.count_if(F.col("_has_due").isNotNull()).alias("open_with_due_date"),
        )
    )
    out = now.join(m, "plant_id", "left").join(o, "plant_id", "left")
    cnt = ["machines_available", "machines_down", "open_orders", "open_rush", "open_with_due_date"]
    return out.select(
        "plant_id", "now", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in cnt]
    )


def audit_schedule(
    schedule_history: DataFrame,
    order_history: DataFrame,
    machine_history: DataFrame,
    horizon: int = 600,
) -> DataFrame:
    """Checks every stored batch against the schedule's rules and the known ids."""
    known_orders = (
        order_history.select("plant_id", "order_id").distinct().withColumn("_ko", F.lit(True))
    )
    known_machines = (
        machine_history.select("plant_id", "machine_id").distinct().withColumn("_km", F.lit(True))
    )
    rows = schedule_history.join(known_orders, ["plant_id", "order_id"], "left").join(
        known_machines, ["plant_id", "machine_id"], "left"
    )
    agg = rows.groupBy("plant_id", "solved_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("order_id").alias("_orders"),
        F.count_distinct("machine_id", "end_minutes").alias("_slots"),
        F.count_if((F.col("end_minutes") < 1) | (F.col("end_minutes") > horizon)).alias(
            "outside_horizon"
        ),
        F.count_if(F.col("tardy_minutes") < 0).alias("negative_tardy"),
        F.count_if(F.col("_ko").isNull()).alias("unknown_orders"),
        F.count_if(F.col("_km").isNull()).alias("unknown_machines"),
    )
    return agg.select(
        "plant_id",
        "solved_at",
        F.col("rows").cast("long"),
        (F.col("rows") - F.col("_orders")).cast("long").alias("repeated_orders"),
        (F.col("rows") - F.col("_slots")).cast("long").alias("shared_slots"),
        *[
            F.col(c).cast("long")
            for c in ["outside_horizon", "negative_tardy", "unknown_orders", "unknown_machines"]
        ],
    )


# The reports stated in DuckDB SQL for the tests, over views named like the tables.

MACHINE_STATUS_SUMMARY_SQL = f"""
SELECT plant_id, status, count(*)::BIGINT AS cnt FROM ({CURRENT_MACHINES_SQL})
GROUP BY plant_id, status ORDER BY plant_id, status
"""

ORDER_STATUS_SUMMARY_SQL = f"""
SELECT plant_id, status, count(*)::BIGINT AS cnt FROM ({CURRENT_ORDERS_SQL})
GROUP BY plant_id, status ORDER BY plant_id, status
"""

MACHINE_STATUS_LIST_SQL = f"""
SELECT plant_id, machine_id, status, type FROM ({CURRENT_MACHINES_SQL})
ORDER BY plant_id, machine_id
"""

TARDINESS_TREND_SQL = """
SELECT plant_id, solved_at, sum(tardy_minutes)::BIGINT AS total_tardy,
       count(*)::BIGINT AS orders_in_batch
FROM schedule_log GROUP BY plant_id, solved_at ORDER BY plant_id, solved_at
"""

NUMBERED_BATCHES_SQL = f"""
SELECT plant_id, solved_at,
       (row_number() OVER (PARTITION BY plant_id ORDER BY solved_at))::INTEGER AS batch_no,
       total_tardy, orders_in_batch
FROM ({TARDINESS_TREND_SQL})
"""

RECENT_RESCHEDULES_SQL = """
SELECT plant_id, seq, order_id, machine_id, end_minutes, tardy_minutes, triggered_by,
       trigger_detail, solved_at
FROM (SELECT *, row_number() OVER (PARTITION BY plant_id
                                  ORDER BY solved_at DESC, order_id, seq) AS rn
      FROM schedule_log)
WHERE rn <= 25
"""

DASHBOARD_KPIS_SQL = f"""
WITH m AS (SELECT plant_id, count(DISTINCT machine_id) AS machines_total
           FROM machine_status_log GROUP BY plant_id),
     o AS (SELECT plant_id, count(DISTINCT order_id) AS orders_total
           FROM order_status_log GROUP BY plant_id),
     t AS ({TARDINESS_TREND_SQL}),
     b AS (SELECT plant_id, count(*) AS batches,
                  arg_max(total_tardy, solved_at) AS last_batch_tardy,
                  arg_max(orders_in_batch, solved_at) AS last_batch_orders
           FROM t GROUP BY plant_id),
     p AS (SELECT plant_id FROM m UNION SELECT plant_id FROM o UNION SELECT plant_id FROM b)
SELECT p.plant_id,
       coalesce(m.machines_total, 0)::BIGINT AS machines_total,
       coalesce(o.orders_total, 0)::BIGINT AS orders_total,
       coalesce(b.batches, 0)::BIGINT AS batches,
       b.last_batch_tardy::BIGINT AS last_batch_tardy,
       b.last_batch_orders::BIGINT AS last_batch_orders
FROM p LEFT JOIN m USING (plant_id) LEFT JOIN o USING (plant_id) LEFT JOIN b USING (plant_id)
"""

PLANT_STATE_SNAPSHOT_SQL = f"""
WITH n AS ({REFERENCE_NOW_SQL}),
     m AS (SELECT plant_id, count(*) FILTER (WHERE status <> 'down') AS machines_available,
                  count(*) FILTER (WHERE status = 'down') AS machines_down
           FROM ({CURRENT_MACHINES_SQL}) GROUP BY plant_id),
     o AS (SELECT oo.plant_id, count(*) AS open_orders,
                  count(*) FILTER (WHERE priority = 'rush') AS open_rush,
                  count(d.order_id) AS open_with_due_date
           FROM ({OPEN_ORDERS_SQL}) oo
           LEFT JOIN ({LATEST_DUE_DATES_SQL}) d USING (plant_id, order_id)
           GROUP BY oo.plant_id)
SELECT n.plant_id, n.now,
       coalesce(machines_available, 0)::BIGINT AS machines_available,
       coalesce(machines_down, 0)::BIGINT AS machines_down,
       coalesce(open_orders, 0)::BIGINT AS open_orders,
       coalesce(open_rush, 0)::BIGINT AS open_rush,
       coalesce(open_with_due_date, 0)::BIGINT AS open_with_due_date
FROM n LEFT JOIN m USING (plant_id) LEFT JOIN o USING (plant_id)
"""

AUDIT_SCHEDULE_SQL = """
WITH ko AS (SELECT DISTINCT plant_id, order_id FROM order_status_log),
     km AS (SELECT DISTINCT plant_id, machine_id FROM machine_status_log)
SELECT s.plant_id, s.solved_at, count(*)::BIGINT AS rows,
       (count(*) - count(DISTINCT s.order_id))::BIGINT AS repeated_orders,
       (count(*) - count(DISTINCT (s.machine_id, s.end_minutes)))::BIGINT AS shared_slots,
       count(*) FILTER (WHERE s.end_minutes < 1 OR s.end_minutes > 600)::BIGINT AS outside_horizon,
       count(*) FILTER (WHERE s.tardy_minutes < 0)::BIGINT AS negative_tardy,
       count(*) FILTER (WHERE ko.order_id IS NULL)::BIGINT AS unknown_orders,
       count(*) FILTER (WHERE km.machine_id IS NULL)::BIGINT AS unknown_machines
FROM schedule_log s
LEFT JOIN ko ON ko.plant_id = s.plant_id AND ko.order_id = s.order_id
LEFT JOIN km ON km.plant_id = s.plant_id AND km.machine_id = s.machine_id
GROUP BY s.plant_id, s.solved_at
"""


def operator_availability_by_shift(operator_history: DataFrame) -> DataFrame:
    """Operators per plant, UTC day and shift, split into available and absent.

    Each operator's latest report (by (event_time, seq)) for a shift and day decides,
    so replayed or corrected reports are counted once.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("event_time") / F.lit(86400)).cast("int"))
    latest = (
        operator_history.withColumn("day", day)
        .groupBy("plant_id", "day", "shift", "operator_id")
        .agg(F.max_by("available", F.struct("event_time", "seq")).alias("available"))
    )
    return latest.groupBy("plant_id", "day", "shift").agg(
        F.count(F.lit(1)).alias("operators"),
        F.count_if("available").alias("available"),
        F.count_if(~F.col("available")).alias("absent"),
    )


def machine_downtime_by_reason(machine_history: DataFrame) -> DataFrame:
    """Breakdowns per plant and reason with their expected repair minutes.

    A breakdown is one (machine, event_time) with status down; copies and replays of it
    count once, with the values of its latest stored row.
    """
    downs = (
        machine_history.filter(F.col("status") == F.lit("down"))
        .groupBy("plant_id", "machine_id", "event_time")
        .agg(
            F.max_by("reason", "seq").alias("reason"),
            F.max_by("expected_repair_min", "seq").alias("repair"),
        )
    )
    return downs.groupBy("plant_id", "reason").agg(
        F.count(F.lit(1)).alias("breakdowns"),
        F.count_distinct("machine_id").alias("machines"),
        F.sum("repair").alias("total_repair_min"),
        F.avg("repair").alias("avg_repair_min"),
    )


OPERATOR_AVAILABILITY_BY_SHIFT_SQL = """
WITH l AS (
  SELECT plant_id, timezone('UTC', event_time)::DATE AS day, shift, operator_id,
         arg_max(available, (event_time, seq)) AS available
  FROM operator_log GROUP BY ALL)
SELECT plant_id, day, shift, count(*)::BIGINT AS operators,
       count(*) FILTER (WHERE available)::BIGINT AS available,
       count(*) FILTER (WHERE NOT available)::BIGINT AS absent
FROM l GROUP BY plant_id, day, shift
"""

MACHINE_DOWNTIME_BY_REASON_SQL = """
WITH d AS (
  SELECT plant_id, machine_id, event_time,
         arg_max_null(reason, seq) AS reason, arg_max_null(expected_repair_min, seq) AS repair
  FROM (SELECT plant_id, machine_id, event_time, seq, reason, expected_repair_min
        FROM machine_status_log WHERE status = 'down')
  GROUP BY plant_id, machine_id, event_time)
SELECT plant_id, reason, count(*)::BIGINT AS breakdowns,
       count(DISTINCT machine_id)::BIGINT AS machines,
       sum(repair) AS total_repair_min, avg(repair) AS avg_repair_min
FROM d GROUP BY plant_id, reason
"""


def machine_board(current: DataFrame) -> DataFrame:
    """The machine list with display labels for the dashboard table."""
    return machine_status_list(current).select(
        "plant_id",
        "machine_id",
        machine_label(F.col("machine_id")).alias("machine_label"),
        status_label(F.col("status")).alias("status_label"),
        type_label(F.col("type")).alias("type_label"),
    )
