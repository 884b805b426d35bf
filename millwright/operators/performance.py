"""How plants perform: order lead times, machine time, schedule adherence, disruption response.

Equal rows stored twice never change a result, and late rows count by their event time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.sequence import last_marked, previous_row
from millwright.functions.time import minute_index
from millwright.operators.runs import MACHINE_KEY
from millwright.operators.state import CURRENT_ORDERS_SQL, REFERENCE_NOW_SQL, current_machines_with_time

ORDER_KEY = ["plant_id", "order_id"]
MINUTE_US = 60_000_000
DAY_US = 1440 * MINUTE_US


def first_time(status: str) -> Column:
    """The earliest event time of a group's rows with exactly this status."""
    return F.min(F.when(F.col("status") == status, F.col("event_time")))


def order_lead_times(order_history: DataFrame) -> DataFrame:
    """Minutes from an order's first queued to its first complete report, per plant and priority.

    Orders that lack either report, or were complete before they were queued, are left out.
    """
    latest = F.struct("event_time", "seq")
    orders = order_history.groupBy(*ORDER_KEY).agg(
        F.max_by("priority", latest).alias("priority"),
        first_time("queued").alias("queued_at"),
        first_time("complete").alias("completed_at"),
    )
    minutes = minute_index(F.col("completed_at")) - minute_index(F.col("queued_at"))
    timed = orders.where("completed_at >= queued_at").withColumn("minutes", minutes)
    return timed.groupBy("plant_id", "priority").agg(
        F.count("*").alias("orders"),
        F.avg("minutes").alias("mean_minutes"),
        F.median("minutes").alias("median_minutes"),
    )


def machine_time_use(machine_history: DataFrame, now: DataFrame) -> DataFrame:
    """Minutes each machine was running, idle and down on each UTC day.

    A status lasts until the machine's next event, the last one until the plant's ``now``.
    Days on which a machine only had other statuses show zeros.
    """
    events = machine_history.select(*MACHINE_KEY, "event_time", "seq", "status")
    between = previous_row(events, MACHINE_KEY, ["event_time", "seq"], ["event_time", "status"]).select(
        *MACHINE_KEY, F.col("prev_status").alias("status"), F.col("prev_event_time").alias("start"), F.col("event_time").alias("end")
    )
    last = current_machines_with_time(machine_history).join(now, "plant_id")
    last = last.select(*MACHINE_KEY, "status", F.col("last_event_time").alias("start"), F.col("now").alias("end"))
    spans = between.union(last).where("end > start")
    spans = spans.withColumns({"start": F.unix_micros("start"), "end": F.unix_micros("end")})
    days = F.sequence(F.floor(F.col("start") / DAY_US), F.floor((F.col("end") - 1) / DAY_US))
    daily = spans.withColumn("day", F.explode(days))
    inside = F.least("end", (F.col("day") + 1) * DAY_US) - F.greatest("start", F.col("day") * DAY_US)
    return (
        daily.groupBy(*MACHINE_KEY, F.date_from_unix_date(F.col("day").cast("int")).alias("day"))
        .agg(
            *[
                (F.sum(F.when(F.col("status") == status, inside).otherwise(0)) / MINUTE_US).alias(f"{status}_minutes")
                for status in ("running", "idle", "down")
            ]
        )
    )


def schedule_adherence(schedule_history: DataFrame, order_history: DataFrame) -> DataFrame:
    """Planned against actual finish of each completed order.

    The plan is the last schedule row solved by the time of the order's first complete report.
    """
    done = order_history.where(F.col("status") == "complete").groupBy(*ORDER_KEY).agg(F.min("event_time").alias("completed_at"))
    plan = F.struct("solved_at", "seq", "machine_id", "end_minutes")
    plans = (
        schedule_history.join(done, ORDER_KEY)
        .where("solved_at <= completed_at")
        .groupBy(*ORDER_KEY)
        .agg(F.max(plan).alias("plan"), F.first("completed_at").alias("completed_at"))
    )
    end = F.col("plan.solved_at") + F.make_dt_interval(mins=F.col("plan.end_minutes"))
    return plans.select(
        *ORDER_KEY, "plan.machine_id", "plan.solved_at", end.alias("planned_end"), "completed_at"
    ).withColumn("delay_minutes", minute_index(F.col("completed_at")) - minute_index(F.col("planned_end")))


def disruption_response(disruptions: DataFrame, schedule_history: DataFrame) -> DataFrame:
    """How long disruptions waited for their plant's next schedule, per plant and cause.

    The next schedule is a forward fill over a clock that runs backwards, so a busy plant's
    rows are spread over tasks by day.
    """
    events = disruptions.select("plant_id", "triggered_by", "trigger_detail", "event_time").distinct()
    solves = schedule_history.select("plant_id", "solved_at").distinct()
    rows = events.withColumn("solved_at", F.lit(None).cast("timestamp")).unionByName(
        solves.withColumn("event_time", F.col("solved_at")), allowMissingColumns=True
    )
    rows = rows.withColumns(
        {"backwards": F.timestamp_micros(-F.unix_micros("event_time")), "waits": F.col("solved_at").isNull()}
    )
    answered = last_marked(rows, ["plant_id"], ["backwards", "waits"], "solved_at", "answer", time_col="backwards")
    wait = (F.unix_micros("answer") - F.unix_micros("event_time")) / MINUTE_US
    return (
        answered.where("waits")
        .groupBy("plant_id", "triggered_by")
        .agg(
            F.count("*").alias("disruptions"),
            F.count_if(F.col("answer").isNull()).alias("unanswered"),
            F.avg(wait).alias("mean_wait_minutes"),
            F.max(wait).alias("max_wait_minutes"),
        )
    )


# The same results in DuckDB SQL for the tests, over views named like the tables.

ORDER_LEAD_TIMES_SQL = f"""
WITH o AS (SELECT plant_id, order_id, min(event_time) FILTER (WHERE status = 'queued') AS q,
                  min(event_time) FILTER (WHERE status = 'complete') AS c
           FROM order_status_log GROUP BY ALL),
     t AS (SELECT plant_id, priority, date_diff('minute', q, c) AS m
           FROM o JOIN ({CURRENT_ORDERS_SQL}) USING (plant_id, order_id) WHERE c >= q)
SELECT plant_id, priority, count(*), avg(m), median(m) FROM t GROUP BY ALL
"""

MACHINE_TIME_USE_SQL = f"""
WITH s AS (SELECT plant_id, machine_id, status, event_time AS a,
                  coalesce(lead(event_time) OVER (PARTITION BY plant_id, machine_id ORDER BY event_time, seq), now) AS b
           FROM machine_status_log JOIN ({REFERENCE_NOW_SQL}) USING (plant_id)),
     d AS (SELECT *, unnest(generate_series(date_trunc('day', a), b, INTERVAL 1 DAY)) AS day FROM s WHERE b > a),
     p AS (SELECT *, epoch_us(least(b, day + INTERVAL 1 DAY)) - epoch_us(greatest(a, day)) AS us FROM d)
SELECT plant_id, machine_id, day::DATE,
       coalesce(sum(us) FILTER (WHERE status = 'running'), 0) / 6e7,
       coalesce(sum(us) FILTER (WHERE status = 'idle'), 0) / 6e7,
       coalesce(sum(us) FILTER (WHERE status = 'down'), 0) / 6e7
FROM p WHERE us > 0 GROUP BY ALL
"""

SCHEDULE_ADHERENCE_SQL = """
WITH c AS (SELECT plant_id, order_id, min(event_time) AS completed_at
           FROM order_status_log WHERE status = 'complete' GROUP BY ALL),
     p AS (SELECT *, row_number() OVER (PARTITION BY plant_id, order_id ORDER BY solved_at DESC, seq DESC) AS n,
                  solved_at + to_minutes(end_minutes) AS planned_end
           FROM schedule_log JOIN c USING (plant_id, order_id) WHERE solved_at <= completed_at)
SELECT plant_id, order_id, machine_id, solved_at, planned_end, completed_at,
       date_diff('minute', planned_end, completed_at)
FROM p WHERE n = 1
"""

DISRUPTION_RESPONSE_SQL = """
WITH e AS (SELECT DISTINCT plant_id, 'machine_breakdown' AS cause, coalesce(nullif(machine_id, ''), 'unknown') AS detail, event_time
           FROM machine_status_log WHERE status = 'down'
           UNION ALL
           SELECT DISTINCT plant_id, 'rush_order', coalesce(nullif(order_id, ''), 'unknown'), event_time
           FROM material_log WHERE event = 'rush_escalation'),
     s AS (SELECT DISTINCT plant_id, solved_at FROM schedule_log),
     w AS (SELECT e.*, (epoch_us(solved_at) - epoch_us(event_time)) / 6e7 AS wait
           FROM e ASOF LEFT JOIN s ON e.plant_id = s.plant_id AND e.event_time <= s.solved_at)
SELECT plant_id, cause, count(*), count(*) - count(wait), avg(wait), max(wait) FROM w GROUP BY ALL
"""
