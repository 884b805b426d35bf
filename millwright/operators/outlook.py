"""What plants promise and how far to trust it: order dates, schedule changes, repair estimates.

Equal rows stored twice never change a result, and late rows count by their event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.sequence import previous_row
from millwright.operators.runs import MACHINE_KEY
from millwright.operators.scheduling import MACHINE_JOB_DURATIONS_SQL, ORDERS_WITH_DUE_DATES_SQL, machine_slots
from millwright.operators.state import CURRENT_MACHINES_SQL, REFERENCE_NOW_SQL, current_machines
from millwright.sources.history import compacted

MINUTE_US = 60_000_000


def queue_positions(candidates: DataFrame) -> DataFrame:
    """Each open order's place in its plant: urgent first, then earliest due, without a cap.

    Orders are numbered within their due time; how many are due earlier comes from one row for
    each due time, so no task holds a whole plant's orders.
    """
    due = ["plant_id", "priority_rank", "due_at"]
    before = Window.partitionBy("plant_id").orderBy("priority_rank", "due_at").rowsBetween(Window.unboundedPreceding, -1)
    earlier = candidates.groupBy(*due).agg(F.count("*").alias("orders"))
    earlier = earlier.select(*due, F.coalesce(F.sum("orders").over(before), F.lit(0)).alias("earlier"))
    place = F.row_number().over(Window.partitionBy(*due).orderBy("order_id"))
    return candidates.withColumn("place", place).join(earlier, due).withColumn("queue_position", F.col("earlier") + F.col("place"))


def promise_dates(candidates: DataFrame, durations: DataFrame) -> DataFrame:
    """When each open order is finished if its plant works off the whole backlog in turn.

    Machines finish jobs back to back; the order at place i gets the plant's i-th finishing
    time. With n orders and m machines that together finish r jobs a minute, n finishing times
    have passed after (n + m) / r minutes, so no more than about n + m are listed.
    """
    orders = candidates.groupBy("plant_id").agg(F.count("*").alias("orders"))
    pace = durations.groupBy("plant_id").agg(F.count("job_minutes").alias("machines"), F.sum(1 / F.col("job_minutes")).alias("rate"))
    enough = F.ceil((F.col("orders") + F.col("machines")) / F.col("rate")).cast("int") + 1
    needed = orders.join(pace.where("rate > 0"), "plant_id").select("plant_id", enough.alias("horizon"))
    slots = machine_slots(durations.join(needed, "plant_id"), F.col("horizon"))
    slots = slots.withColumnRenamed("slot_rank", "queue_position")
    expected = F.timestamp_micros(F.unix_micros("now") + F.col("end_minutes").cast("long") * MINUTE_US)
    late = F.floor((F.unix_micros("expected_at") - F.unix_micros("due_at")) / MINUTE_US)
    return (
        queue_positions(candidates)
        .join(slots, ["plant_id", "queue_position"], "left")
        .withColumn("expected_at", expected)
        .select(
            "plant_id",
            "order_id",
            F.col("queue_position").cast("long"),
            "machine_id",
            "expected_at",
            "due_at",
            "has_real_due_date",
            F.when(F.col("has_real_due_date") & F.col("expected_at").isNotNull(), F.greatest(late, F.lit(0))).alias("late_minutes"),
        )
    )


def schedule_changes(schedule_history: DataFrame, order_history: DataFrame) -> DataFrame:
    """How each schedule of a plant differs from the one before: orders kept, moved, added, gone.

    Every order stands once in its own batch and once, as the old plan, in the next, so the two
    meet in one grouping. Orders that are gone were finished by then, or dropped.
    """
    plans = schedule_history.groupBy("plant_id", "solved_at", "order_id").agg(
        F.max(F.struct("seq", "machine_id", "end_minutes")).alias("plan")
    )
    in_turn = Window.partitionBy("plant_id").orderBy("solved_at")
    batches = schedule_history.select("plant_id", "solved_at").distinct()
    batches = batches.select("*", F.lag("solved_at").over(in_turn).alias("previous"), F.lead("solved_at").over(in_turn).alias("next"))
    plan = F.struct("plan.machine_id", (F.unix_micros("solved_at") / MINUTE_US + F.col("plan.end_minutes")).alias("finish"))
    none = F.lit(None)
    sides = F.array(
        F.struct(F.col("solved_at").alias("batch"), F.col("previous").alias("before"), plan.alias("new"), none.alias("old")),
        F.struct(F.col("next").alias("batch"), F.col("solved_at").alias("before"), none.alias("new"), plan.alias("old")),
    )
    both = (
        plans.join(batches, ["plant_id", "solved_at"])
        .select("plant_id", "order_id", F.explode(sides).alias("side"))
        .select("plant_id", "order_id", "side.*")
        .where("batch is not null and before is not null")
        .groupBy("plant_id", "batch", "before", "order_id")
        .agg(F.max("new").alias("new"), F.max("old").alias("old"))
    )
    done = order_history.where("status = 'complete'").groupBy("plant_id", "order_id").agg(F.min("event_time").alias("done_at"))
    same = F.col("new.machine_id").eqNullSafe(F.col("old.machine_id"))
    stays, gone = F.col("new").isNotNull() & F.col("old").isNotNull(), F.col("new").isNull()
    finished = F.coalesce(F.col("done_at") <= F.col("batch"), F.lit(False))
    return (
        both.join(done, ["plant_id", "order_id"], "left")
        .groupBy("plant_id", F.col("batch").alias("solved_at"), F.col("before").alias("previous_solved_at"))
        .agg(
            F.count_if(stays & same).alias("kept"),
            F.count_if(stays & ~same).alias("moved"),
            F.count_if(F.col("old").isNull()).alias("added"),
            F.count_if(gone & finished).alias("finished"),
            F.count_if(gone & ~finished).alias("dropped"),
            F.avg(F.abs(F.col("new.finish") - F.col("old.finish"))).alias("mean_shift_minutes"),
        )
    )


def repair_estimate_accuracy(machine_history: DataFrame) -> DataFrame:
    """Estimated against actual downtime of finished breakdowns, per machine type and reason.

    A breakdown lasts from a machine's first down event to its next event of another status.
    """
    order = ["event_time", "seq"]
    events = compacted(machine_history, "machine_status_log").withColumn("down", F.coalesce(F.col("status") == "down", F.lit(False)))
    events = previous_row(events, MACHINE_KEY, order, ["down"])
    turns = events.where("down != coalesce(prev_down, false)").drop("prev_down")
    ended = previous_row(turns, MACHINE_KEY, order, ["event_time", "reason", "expected_repair_min"]).where("not down")
    actual = (F.unix_micros("event_time") - F.unix_micros("prev_event_time")) / MINUTE_US
    found = ended.select(
        *MACHINE_KEY, F.col("prev_reason").alias("reason"), F.col("prev_expected_repair_min").alias("estimate"), actual.alias("actual")
    )
    timed = F.when(F.col("estimate").isNotNull(), F.col("actual"))
    return (
        found.join(current_machines(machine_history).select(*MACHINE_KEY, "type"), MACHINE_KEY)
        .groupBy("type", "reason")
        .agg(
            F.count("*").alias("breakdowns"),
            F.count("estimate").alias("estimated"),
            F.avg("estimate").alias("mean_estimate"),
            F.avg(timed).alias("mean_actual"),
            F.avg(F.abs(timed - F.col("estimate"))).alias("mean_abs_error"),
            F.count_if(timed > F.col("estimate")).alias("overran"),
        )
    )


# The same results in DuckDB SQL for the tests, over views named like the tables.

PROMISE_DATES_SQL = f"""
WITH o AS (SELECT d.*, row_number() OVER (PARTITION BY plant_id
                  ORDER BY (priority IS DISTINCT FROM 'rush')::INT, due_at, order_id) AS i
           FROM ({ORDERS_WITH_DUE_DATES_SQL}) d),
     n AS (SELECT plant_id, count(*) AS n FROM o GROUP BY ALL),
     s AS (SELECT plant_id, machine_id, unnest(generate_series(1, n)) * job_minutes AS m
           FROM ({MACHINE_JOB_DURATIONS_SQL}) JOIN n USING (plant_id)),
     r AS (SELECT *, row_number() OVER (PARTITION BY plant_id ORDER BY m, machine_id) AS i FROM s),
     e AS (SELECT o.*, machine_id, now + to_minutes(m::BIGINT) AS expected_at
           FROM o JOIN ({REFERENCE_NOW_SQL}) USING (plant_id) LEFT JOIN r USING (plant_id, i))
SELECT plant_id, order_id, i, machine_id, expected_at, due_at, has_real_due_date,
       CASE WHEN has_real_due_date THEN greatest(0, floor((epoch_us(expected_at) - epoch_us(due_at)) / 6e7))::BIGINT END
FROM e
"""

SCHEDULE_CHANGES_SQL = """
WITH p AS (SELECT plant_id, solved_at, order_id, arg_max(machine_id, seq) AS m,
                  epoch_us(solved_at) / 6e7 + arg_max(end_minutes, seq) AS f
           FROM schedule_log GROUP BY plant_id, solved_at, order_id),
     b AS (SELECT plant_id, solved_at, lag(solved_at) OVER (PARTITION BY plant_id ORDER BY solved_at) AS previous
           FROM (SELECT DISTINCT plant_id, solved_at FROM schedule_log)),
     x AS (SELECT b.*, order_id, m, f, true AS here FROM p JOIN b USING (plant_id, solved_at) WHERE previous IS NOT NULL),
     y AS (SELECT b.*, order_id, m, f, true AS here FROM p JOIN b ON p.plant_id = b.plant_id AND p.solved_at = b.previous),
     c AS (SELECT plant_id, order_id, min(event_time) AS done FROM order_status_log WHERE status = 'complete' GROUP BY ALL)
SELECT plant_id, solved_at, previous, count(*) FILTER (WHERE b AND o AND same), count(*) FILTER (WHERE b AND o AND NOT same),
       count(*) FILTER (WHERE o IS NULL), count(*) FILTER (WHERE b IS NULL AND done), count(*) FILTER (WHERE b IS NULL AND NOT done),
       avg(shift)
FROM (SELECT plant_id, solved_at, previous, x.here AS b, y.here AS o, x.m IS NOT DISTINCT FROM y.m AS same,
             abs(x.f - y.f) AS shift, coalesce(done <= solved_at, false) AS done
      FROM x FULL JOIN y USING (plant_id, solved_at, previous, order_id) LEFT JOIN c USING (plant_id, order_id))
GROUP BY ALL
"""

REPAIR_ESTIMATE_ACCURACY_SQL = f"""
WITH e AS (SELECT plant_id, machine_id, status, type, reason, expected_repair_min AS est, event_time, min(seq) AS seq
           FROM machine_status_log GROUP BY ALL),
     d AS (SELECT *, lag(status) OVER w AS before, min(CASE WHEN status IS DISTINCT FROM 'down' THEN event_time END)
                  OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS ended
           FROM e WINDOW w AS (PARTITION BY plant_id, machine_id ORDER BY event_time, seq)),
     b AS (SELECT plant_id, machine_id, reason, est, (epoch_us(ended) - epoch_us(event_time)) / 6e7 AS act
           FROM d WHERE status = 'down' AND before IS DISTINCT FROM 'down' AND ended IS NOT NULL)
SELECT m.type, reason, count(*), count(est), avg(est), avg(act) FILTER (WHERE est IS NOT NULL),
       avg(abs(act - est)), count(*) FILTER (WHERE act > est)
FROM b JOIN ({CURRENT_MACHINES_SQL}) m USING (plant_id, machine_id) GROUP BY ALL
"""
