"""Order assignment at minimum weighted tardiness, for every plant at once.

The problem per plant: each selected order goes to one available machine; jobs on a
machine run back to back and end by the horizon; an order's tardiness is
``max(0, end - due_minutes)`` and the weighted sum is minimised. A job's length depends
only on the machine, so:

1. Idle time never helps: machine ``m`` offers end times ``d_m, 2 d_m, ...`` (its slots).
2. ``n`` orders fit exactly when there are ``n`` slots, and the ``n`` earliest slots suffice.
3. Among orders of equal weight, earliest due first is optimal. With two weights the only
   choice is how to interleave the sorted urgent and normal lists, which a dynamic
   programme over (i urgent, j normal) placed in the first ``i + j`` slots solves exactly.

Spark does all the work that grows with the data (state, ranking, slots); each solve task
sees at most ``cap`` orders and ``cap`` slots of one plant.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millwright.functions.lookups import changeover_minutes, priority_rank, priority_weight
from millwright.operators.runs import MACHINE_RUNS_SQL
from millwright.operators.state import (
    AVAILABLE_MACHINES_SQL,
    CURRENT_MACHINES_SQL,
    LATEST_DUE_DATES_SQL,
    OPEN_ORDERS_SQL,
    REFERENCE_NOW_SQL,
)
from millwright.session import ensure_checkpoint_dir

DEFAULT_CAP = 30
DEFAULT_HORIZON = 600
FALLBACK_DUE_HOURS = 24
PLANT = ["plant_id"]
#: Plants whose orders and slots a task holds as Python objects at a time.
SOLVED_AT_ONCE = 200


# ---------------------------------------------------------------- orders


def orders_with_due_dates(
    open_orders: DataFrame,
    due_dates: DataFrame,
    now: DataFrame,
    fallback_hours: int = FALLBACK_DUE_HOURS,
) -> DataFrame:
    """Each open order with its due time: the latest due date at 00:00 UTC, else now + 24 h.

    Keeps the plant clock as ``now`` for the minute arithmetic downstream.
    """
    o = open_orders.join(due_dates, ["plant_id", "order_id"], "left").join(now, "plant_id")
    real = F.col("due_date").isNotNull()
    midnight = F.timestamp_seconds(F.unix_date("due_date").cast("long") * F.lit(86400))
    fallback = F.col("now") + F.expr(f"INTERVAL {int(fallback_hours)} HOURS")
    return o.select(
        "plant_id",
        "order_id",
        "status",
        "priority",
        F.when(real, midnight).otherwise(fallback).alias("due_at"),
        real.alias("has_real_due_date"),
        "now",
    )


def order_weights(open_orders: DataFrame) -> DataFrame:
    """Priority rank (0 urgent, 1 other) and tardiness weight (3 urgent, 1 other)."""
    return open_orders.select(
        "plant_id",
        "order_id",
        "priority",
        priority_rank(F.col("priority")).alias("priority_rank"),
        priority_weight(F.col("priority")).alias("weight"),
    )


def due_minutes(due_at: Column, now: Column, horizon: int | Column) -> Column:
    """Minutes from now to due, clamped to [0, horizon], rounded down."""
    minutes = (F.unix_micros(due_at) - F.unix_micros(now)) / F.lit(60_000_000.0)
    h = horizon if isinstance(horizon, Column) else F.lit(horizon)
    return F.floor(F.least(F.greatest(minutes, F.lit(0.0)), h.cast("double"))).cast("int")


def order_candidates(orders_due: DataFrame) -> DataFrame:
    """Orders with due time, rank and weight: everything needed to pick and solve."""
    return orders_due.select(
        "*",
        priority_rank(F.col("priority")).alias("priority_rank"),
        priority_weight(F.col("priority")).alias("weight"),
    )


def _pick_window() -> Window:
    return Window.partitionBy("plant_id").orderBy("priority_rank", "due_at", "order_id")


def select_orders(
    candidates: DataFrame, cap: int = DEFAULT_CAP, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """At most ``cap`` orders per plant: urgent first, then earliest unclamped due time.

    The rank filter on a literal plans as a group limit that is applied partially before
    the shuffle, so even a plant with millions of open orders sends only ``cap`` rows per
    input partition.
    """
    ranked = candidates.withColumn("pick_rank", F.row_number().over(_pick_window()))
    sel = ranked.filter(F.col("pick_rank") <= F.lit(cap))
    return sel.select(
        "plant_id",
        "order_id",
        F.col("pick_rank").cast("int"),
        "priority",
        "weight",
        "due_at",
        "has_real_due_date",
        due_minutes(F.col("due_at"), F.col("now"), horizon).alias("due_minutes"),
    )


def due_date_coverage(selected: DataFrame) -> DataFrame:
    """Selected orders per plant and how many of them carry a real due date."""
    return selected.groupBy("plant_id").agg(
        F.count(F.lit(1)).alias("selected"),
        F.count_if("has_real_due_date").alias("with_real_due_date"),
    )


# ---------------------------------------------------------------- machines


def machine_changeover(machines: DataFrame) -> DataFrame:
    """Fixed changeover minutes per machine by its exact type."""
    return machines.select(
        "plant_id", "machine_id", "type", changeover_minutes(F.col("type")).alias("changeover_minutes")
    )


class TypeMinutes:
    """Run minutes predicted per machine type, with the value used for other types.

    ``by_type`` has one row (type, minutes) per type; None means that every machine gets
    the fallback.
    """

    def __init__(self, by_type: DataFrame | None, fallback: float | None):
        self.by_type = by_type
        self.fallback = fallback

    @classmethod
    def from_runs(cls, runs: DataFrame) -> "TypeMinutes":
        """Mean run length per type; others get that of runs without a type, else of all runs."""
        ensure_checkpoint_dir(runs.sparkSession)
        totals = runs.groupBy("type").agg(F.count(F.lit(1)).alias("n"), F.sum("duration_minutes").alias("s"))
        totals = totals.checkpoint()  # one row per type, so that the runs are computed once
        untyped = F.col("type").isNull()
        mean = F.coalesce(
            F.try_divide(F.sum(F.when(untyped, F.col("s"))), F.sum(F.when(untyped, F.col("n")))),
            F.try_divide(F.sum("s"), F.sum("n")),
        )
        by_type = totals.filter(~untyped).select("type", (F.col("s") / F.col("n")).alias("minutes"))
        return cls(by_type, totals.agg(mean).first()[0])

    def joined(self, machines: DataFrame) -> DataFrame:
        """The machines with their ``type_minutes``."""
        fallback = F.lit(self.fallback).cast("double")
        if self.by_type is None:
            return machines.withColumn("type_minutes", fallback)
        found = machines.join(self.by_type, "type", "left")
        return found.withColumn("type_minutes", F.coalesce("minutes", fallback)).drop("minutes")


def machine_job_durations(available: DataFrame, predicted: Column) -> DataFrame:
    """Minutes one job takes on each available machine: prediction plus changeover, rounded.

    ``predicted`` is a column expression over ``available``; rounding is half to even and the
    result is at least one minute.
    """
    d = available.withColumn("predicted_minutes", predicted).withColumn(
        "changeover_minutes", changeover_minutes(F.col("type"))
    )
    total = F.col("predicted_minutes") + F.col("changeover_minutes")
    job = F.when(total.isNotNull(), F.greatest(F.lit(1), F.bround(total, 0).cast("int")))
    return d.select(
        "plant_id",
        "machine_id",
        "type",
        F.col("predicted_minutes").cast("double"),
        "changeover_minutes",
        job.cast("int").alias("job_minutes"),
    )


def _slot_rows(durations: DataFrame, horizon: int, per_machine: int | None) -> DataFrame:
    fits = durations.filter(F.col("job_minutes").isNotNull() & (F.col("job_minutes") <= horizon))
    count = F.floor(F.lit(horizon) / F.col("job_minutes")).cast("int")
    if per_machine is not None:
        count = F.least(count, F.lit(per_machine))
    k = F.explode(F.sequence(F.lit(1), count)).alias("k")
    return fits.select("plant_id", "machine_id", "job_minutes", k).select(
        "plant_id", "machine_id", (F.col("k") * F.col("job_minutes")).cast("int").alias("end_minutes")
    )


def machine_slots(durations: DataFrame, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Every back-to-back end time within the horizon, ranked per plant by (end, machine).

    The rank is the number of the plant's slots ending earlier plus the position among
    slots ending at the same minute, so the ordered work is split by end minute and no
    task holds a whole plant.
    """
    s = _slot_rows(durations, horizon, None)
    per_end = s.groupBy("plant_id", "end_minutes").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("plant_id").orderBy("end_minutes").rowsBetween(
        Window.unboundedPreceding, -1
    )
    per_end = per_end.select(
        "plant_id", "end_minutes", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    within = Window.partitionBy("plant_id", "end_minutes").orderBy("machine_id")
    s = s.join(per_end, ["plant_id", "end_minutes"])
    return s.select(
        "plant_id",
        "machine_id",
        "end_minutes",
        (F.col("_before") + F.row_number().over(within)).cast("int").alias("slot_rank"),
    )


def first_slots(durations: DataFrame, limit: int, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """The ``limit`` earliest slots of each plant, ranked as in ``machine_slots``."""
    s = _slot_rows(durations, horizon, limit)
    w = Window.partitionBy("plant_id").orderBy("end_minutes", "machine_id")
    s = s.withColumn("slot_rank", F.row_number().over(w)).filter(F.col("slot_rank") <= F.lit(limit))
    return s.select("plant_id", "machine_id", "end_minutes", F.col("slot_rank").cast("int"))


def slot_counts(durations: DataFrame, horizon: int | Column = DEFAULT_HORIZON) -> DataFrame:
    """Number of slots per plant, without listing them."""
    h = horizon if isinstance(horizon, Column) else F.lit(horizon)
    per_machine = F.when(F.col("job_minutes").isNotNull(), F.floor(h / F.col("job_minutes")))
    return durations.groupBy("plant_id").agg(
        F.coalesce(F.sum(per_machine), F.lit(0)).cast("long").alias("slots")
    )


def candidate_assignments(selected: DataFrame, durations: DataFrame, salt: int = 16) -> DataFrame:
    """Every selected order paired with every available machine of its plant.

    The output is ``cap`` rows per machine. Machines are spread over ``salt`` sub-groups
    of their plant and the (at most ``cap``) orders are copied to each, so a plant with
    very many machines is paired by ``salt`` tasks instead of one.
    """
    m = durations.select(
        "plant_id",
        "machine_id",
        "job_minutes",
        F.pmod(F.xxhash64("machine_id"), F.lit(salt)).alias("_salt"),
    )
    o = selected.select(
        "plant_id", "order_id", F.explode(F.sequence(F.lit(0), F.lit(salt - 1))).alias("_salt")
    )
    return o.join(m, ["plant_id", "_salt"]).select("plant_id", "order_id", "machine_id", "job_minutes")


# ---------------------------------------------------------------- solving


def interleave_schedule(
    heavy_due: Sequence[int],
    light_due: Sequence[int],
    ends: Sequence[int],
    heavy_weight: int,
    light_weight: int,
) -> tuple[int, list[tuple[str, int]]]:
    """Minimum weighted tardiness of placing two EDD-sorted lists into ascending slots.

    Returns the objective and, per slot position, which list and which index it takes.
    """
    r, n = len(heavy_due), len(light_due)
    big = float("inf")
    f = [[big] * (n + 1) for _ in range(r + 1)]
    took_heavy = [[False] * (n + 1) for _ in range(r + 1)]
    f[0][0] = 0
    for i in range(r + 1):
        row, prev = f[i], f[i - 1] if i else None
        for j in range(n + 1):
            if i == 0 and j == 0:
                continue
            c = ends[i + j - 1]
            best = big
            if i:
                late = c - heavy_due[i - 1]
                best = prev[j] + (heavy_weight * late if late > 0 else 0)
                took_heavy[i][j] = True
            if j:
                late = c - light_due[j - 1]
                v = row[j - 1] + (light_weight * late if late > 0 else 0)
                if v < best:
                    best = v
                    took_heavy[i][j] = False
            row[j] = best
    order: list[tuple[str, int]] = []
    i, j = r, n
    while i + j > 0:
        if took_heavy[i][j]:
            i -= 1
            order.append(("h", i))
        else:
            j -= 1
            order.append(("l", j))
    order.reverse()
    return int(f[r][n]), order


def _solve_plant(orders: list[dict], slots: list[dict]) -> list[tuple]:
    """The rows of one plant without its keys; ``slots`` are in order and at least as many."""
    rows = sorted((o["due_minutes"], o["pick_rank"], o["order_id"], o["weight"]) for o in orders)
    weights = sorted({r[3] for r in rows})
    if len(weights) > 2:
        raise ValueError("the interleaving solve supports at most two tardiness weights")
    heavy_w, light_w = weights[-1], weights[0]
    heavy = [r for r in rows if r[3] == heavy_w] if len(weights) == 2 else []
    light = [r for r in rows if r[3] == light_w] if len(weights) == 2 else rows
    ends = [s["end_minutes"] for s in slots[: len(rows)]]
    objective, placement = interleave_schedule([r[0] for r in heavy], [r[0] for r in light], ends, heavy_w, light_w)
    out = []
    for slot, end, (which, idx) in zip(slots, ends, placement):
        due, _, order_id, weight = (heavy if which == "h" else light)[idx]
        out.append((order_id, slot["machine_id"], end, max(0, end - due), weight, objective))
    return out


def assign_orders(
    selected: DataFrame,
    slots: DataFrame,
    keys: Sequence[str] = ("plant_id",),
    partitions: int | None = None,
) -> DataFrame:
    """One machine and end minute per selected order, at minimum weighted tardiness.

    Groups with fewer slots than orders are infeasible and give no rows. Every row carries
    its group's ``objective``. ``keys`` may add scenario columns in front of ``plant_id``.
    Each group becomes one row with its few orders and slots. These rows are dealt by their
    keys into ``partitions`` parts (default: the session's shuffle partitions), so the many
    small solves spread over all tasks, and a task solves them batch by batch.
    """
    keys = list(keys)
    key_fields = [selected.schema[k] for k in keys]
    schema = T.StructType(
        [T.StructField(f.name, f.dataType) for f in key_fields]
        + [
            T.StructField("order_id", T.StringType()),
            T.StructField("machine_id", T.StringType()),
            T.StructField("end_minutes", T.IntegerType()),
            T.StructField("tardy_minutes", T.IntegerType()),
            T.StructField("weight", T.IntegerType()),
            T.StructField("objective", T.LongType()),
        ]
    )

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            types = [batch.schema.field(k).type for k in keys]
            types += [pa.string(), pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.int64()]
            for start in range(0, batch.num_rows, SOLVED_AT_ONCE):
                rows = []
                for group in batch.slice(start, SOLVED_AT_ONCE).to_pylist():
                    own = tuple(group[k] for k in keys)
                    rows += [own + r for r in _solve_plant(group["_orders"], group["_slots"])]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=schema.names)

    n = partitions or int(selected.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = F.struct(*(F.col(c).cast("int").alias(c) for c in ("pick_rank", "weight", "due_minutes")), "order_id")
    o = selected.groupBy(*keys).agg(F.collect_list(order).alias("_orders"))
    slot = F.struct("slot_rank", "machine_id", F.col("end_minutes").cast("int").alias("end_minutes"))
    s = slots.groupBy(*keys).agg(F.array_sort(F.collect_list(slot)).alias("_slots"))
    s = s.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    groups = o.join(s, same).where(F.size("_slots") >= F.size("_orders")).select(*keys, "_orders", "_slots")
    return groups.repartition(n, *keys).mapInArrow(solve, schema)


def weighted_tardiness(assignment: DataFrame, keys: Sequence[str] = ("plant_id",)) -> DataFrame:
    """Per solved group: number of orders and the optimal objective."""
    return assignment.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders"), F.max("objective").cast("long").alias("objective")
    )


def naive_tardiness(selected: DataFrame, slots: DataFrame) -> DataFrame:
    """Rush-first schedule: the i-th picked order takes the i-th earliest slot."""
    j = selected.join(
        slots.withColumnRenamed("slot_rank", "pick_rank"), ["plant_id", "pick_rank"]
    )
    cost = F.col("weight") * F.greatest(F.lit(0), F.col("end_minutes") - F.col("due_minutes"))
    return j.groupBy("plant_id").agg(F.sum(cost.cast("long")).alias("naive"))


def schedule_status(
    plants: DataFrame,
    orders: DataFrame,
    machines: DataFrame,
    available: DataFrame,
    slots: DataFrame,
) -> DataFrame:
    """Per plant (and scenario): no_orders, no_machines, all_down, infeasible or optimal.

    ``plants`` lists the groups to report (``plant_id`` plus any scenario columns); each
    count frame holds one count column (``orders``, ``machines``, ``available``, ``slots``)
    keyed by the group columns it shares with ``plants``.
    """
    d = plants
    for frame in (orders, machines, available, slots):
        d = d.join(frame, [c for c in frame.columns if c in plants.columns], "left")
    cnt = {
        c: F.coalesce(F.col(c), F.lit(0)).cast("long")
        for c in ["orders", "machines", "available", "slots"]
    }
    status = (
        F.when(cnt["orders"] == 0, "no_orders")
        .when(cnt["machines"] == 0, "no_machines")
        .when(cnt["available"] == 0, "all_down")
        .when(cnt["slots"] < cnt["orders"], "infeasible")
        .otherwise("optimal")
    )
    return d.select(*plants.columns, status.alias("status"), *[v.alias(k) for k, v in cnt.items()])


def count_per(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))




# Solve inputs stated in DuckDB SQL for the tests, over views named like the tables.
ORDERS_WITH_DUE_DATES_SQL = f"""
SELECT o.plant_id, o.order_id, o.status, o.priority,
       CASE WHEN d.due_date IS NOT NULL THEN d.due_date::TIMESTAMP AT TIME ZONE 'UTC'
            ELSE n.now + INTERVAL 24 HOURS END AS due_at,
       d.due_date IS NOT NULL AS has_real_due_date
FROM ({OPEN_ORDERS_SQL}) o
LEFT JOIN ({LATEST_DUE_DATES_SQL}) d USING (plant_id, order_id)
JOIN ({REFERENCE_NOW_SQL}) n USING (plant_id)
"""

ORDER_WEIGHTS_SQL = f"""
SELECT plant_id, order_id, priority,
       (CASE WHEN priority = 'rush' THEN 0 ELSE 1 END)::INTEGER AS priority_rank,
       (CASE WHEN priority = 'rush' THEN 3 ELSE 1 END)::INTEGER AS weight
FROM ({OPEN_ORDERS_SQL})
"""

DUE_MINUTES_SQL = f"""
SELECT w.plant_id, w.order_id,
       floor(least(greatest((epoch_us(w.due_at) - epoch_us(n.now)) / 60000000.0, 0), 600))::INTEGER
           AS due_minutes
FROM ({ORDERS_WITH_DUE_DATES_SQL}) w JOIN ({REFERENCE_NOW_SQL}) n USING (plant_id)
"""

MACHINE_CHANGEOVER_SQL = f"""
SELECT plant_id, machine_id, type,
       (CASE type WHEN 'CNC' THEN 15 WHEN 'Press' THEN 20 WHEN 'Assembly' THEN 10
                  WHEN 'Paint' THEN 25 WHEN 'Weld' THEN 15 ELSE 15 END)::INTEGER
           AS changeover_minutes
FROM ({CURRENT_MACHINES_SQL})
"""

MACHINE_JOB_DURATIONS_SQL = f"""
WITH r AS ({MACHINE_RUNS_SQL}),
     tm AS (SELECT type, sum(duration_minutes)::DOUBLE / count(*) AS m FROM r GROUP BY type),
     fb AS (SELECT coalesce((SELECT m FROM tm WHERE type IS NULL),
                            (SELECT sum(duration_minutes)::DOUBLE / count(*) FROM r)) AS f),
     a AS ({AVAILABLE_MACHINES_SQL}),
     p AS (SELECT a.plant_id, a.machine_id, a.type,
                  coalesce(tm.m, fb.f) AS predicted_minutes,
                  (CASE a.type WHEN 'CNC' THEN 15 WHEN 'Press' THEN 20 WHEN 'Assembly' THEN 10
                               WHEN 'Paint' THEN 25 WHEN 'Weld' THEN 15 ELSE 15 END)::INTEGER
                      AS changeover_minutes
           FROM a LEFT JOIN tm ON a.type = tm.type CROSS JOIN fb)
SELECT plant_id, machine_id, type, predicted_minutes, changeover_minutes,
       greatest(1, round_even(predicted_minutes + changeover_minutes, 0))::INTEGER AS job_minutes
FROM p
"""

SELECT_ORDERS_SQL = f"""
WITH w AS ({ORDERS_WITH_DUE_DATES_SQL}), n AS ({REFERENCE_NOW_SQL}),
     r AS (SELECT w.*, n.now,
                  (CASE WHEN priority = 'rush' THEN 0 ELSE 1 END) AS priority_rank,
                  row_number() OVER (PARTITION BY w.plant_id
                      ORDER BY (CASE WHEN priority = 'rush' THEN 0 ELSE 1 END), due_at, order_id)
                      AS pick_rank
           FROM w JOIN n USING (plant_id))
SELECT plant_id, order_id, pick_rank::INTEGER AS pick_rank, priority,
       (CASE WHEN priority = 'rush' THEN 3 ELSE 1 END)::INTEGER AS weight,
       due_at, has_real_due_date,
       floor(least(greatest((epoch_us(due_at) - epoch_us(now)) / 60000000.0, 0), 600))::INTEGER
           AS due_minutes
FROM r WHERE pick_rank <= 30
"""

DUE_DATE_COVERAGE_SQL = f"""
SELECT plant_id, count(*)::BIGINT AS selected,
       count(*) FILTER (WHERE has_real_due_date)::BIGINT AS with_real_due_date
FROM ({SELECT_ORDERS_SQL}) GROUP BY plant_id
"""

CANDIDATE_ASSIGNMENTS_SQL = f"""
SELECT s.plant_id, s.order_id, d.machine_id, d.job_minutes
FROM ({SELECT_ORDERS_SQL}) s JOIN ({MACHINE_JOB_DURATIONS_SQL}) d USING (plant_id)
"""

MACHINE_SLOTS_SQL = f"""
WITH d AS (SELECT * FROM ({MACHINE_JOB_DURATIONS_SQL}) WHERE job_minutes <= 600),
     s AS (SELECT plant_id, machine_id, (k * job_minutes)::INTEGER AS end_minutes
           FROM d, range(1, 600 // job_minutes + 1) t(k))
SELECT plant_id, machine_id, end_minutes,
       row_number() OVER (PARTITION BY plant_id ORDER BY end_minutes, machine_id)::INTEGER
           AS slot_rank
FROM s
"""

SCHEDULE_STATUS_SQL = f"""
WITH n AS ({REFERENCE_NOW_SQL}),
     o AS (SELECT plant_id, count(*) AS orders FROM ({SELECT_ORDERS_SQL}) GROUP BY plant_id),
     m AS (SELECT plant_id, count(*) AS machines FROM ({CURRENT_MACHINES_SQL}) GROUP BY plant_id),
     a AS (SELECT plant_id, count(*) AS available FROM ({AVAILABLE_MACHINES_SQL})
           GROUP BY plant_id),
     s AS (SELECT plant_id, sum(600 // job_minutes) AS slots FROM ({MACHINE_JOB_DURATIONS_SQL})
           GROUP BY plant_id),
     c AS (SELECT n.plant_id, coalesce(orders, 0)::BIGINT AS orders,
                  coalesce(machines, 0)::BIGINT AS machines,
                  coalesce(available, 0)::BIGINT AS available, coalesce(slots, 0)::BIGINT AS slots
           FROM n LEFT JOIN o USING (plant_id) LEFT JOIN m USING (plant_id)
           LEFT JOIN a USING (plant_id) LEFT JOIN s USING (plant_id))
SELECT plant_id,
       CASE WHEN orders = 0 THEN 'no_orders' WHEN machines = 0 THEN 'no_machines'
            WHEN available = 0 THEN 'all_down' WHEN slots < orders THEN 'infeasible'
            ELSE 'optimal' END AS status,
       orders, machines, available, slots
FROM c
"""

# The optimal objective as a recursion over (urgent placed i, normal placed j): every path
# to (i, j) has i + j steps, so each step keeps the least cost per (plant, i, j).
WEIGHTED_TARDINESS_SQL = f"""
WITH RECURSIVE
sel AS ({SELECT_ORDERS_SQL}),
st AS (SELECT plant_id FROM ({SCHEDULE_STATUS_SQL}) WHERE status = 'optimal'),
sl AS ({MACHINE_SLOTS_SQL}),
cnt AS (SELECT plant_id, count(*) FILTER (WHERE weight = 3) AS nr,
               count(*) FILTER (WHERE weight <> 3) AS nn
        FROM sel JOIN st USING (plant_id) GROUP BY plant_id),
r AS (SELECT plant_id, due_minutes AS due,
             row_number() OVER (PARTITION BY plant_id ORDER BY due_minutes, pick_rank) AS k
      FROM sel WHERE weight = 3),
n AS (SELECT plant_id, due_minutes AS due,
             row_number() OVER (PARTITION BY plant_id ORDER BY due_minutes, pick_rank) AS k
      FROM sel WHERE weight <> 3),
f(plant_id, i, j, cost) AS (
  SELECT plant_id, 0, 0, 0::BIGINT FROM cnt
  UNION ALL
  SELECT plant_id, i, j, min(cost) FROM (
    SELECT f.plant_id, f.i + 1 AS i, f.j, f.cost + 3 * greatest(0, s.end_minutes - r.due) AS cost
    FROM f JOIN r ON r.plant_id = f.plant_id AND r.k = f.i + 1
           JOIN sl s ON s.plant_id = f.plant_id AND s.slot_rank = f.i + f.j + 1
    UNION ALL
    SELECT f.plant_id, f.i, f.j + 1, f.cost + greatest(0, s.end_minutes - n.due)
    FROM f JOIN n ON n.plant_id = f.plant_id AND n.k = f.j + 1
           JOIN sl s ON s.plant_id = f.plant_id AND s.slot_rank = f.i + f.j + 1
  ) GROUP BY plant_id, i, j
)
SELECT f.plant_id, (cnt.nr + cnt.nn)::BIGINT AS orders, f.cost::BIGINT AS objective
FROM f JOIN cnt ON f.plant_id = cnt.plant_id AND f.i = cnt.nr AND f.j = cnt.nn
"""

RUSH_FIRST_GAP_SQL = f"""
WITH sel AS ({SELECT_ORDERS_SQL}),
     sl AS ({MACHINE_SLOTS_SQL}),
     opt AS ({WEIGHTED_TARDINESS_SQL}),
     naive AS (SELECT sel.plant_id,
                      sum(sel.weight * greatest(0, sl.end_minutes - sel.due_minutes)) AS naive
               FROM sel JOIN sl ON sl.plant_id = sel.plant_id AND sl.slot_rank = sel.pick_rank
               GROUP BY sel.plant_id)
SELECT opt.plant_id, coalesce(naive, 0)::BIGINT AS naive, opt.objective AS optimal,
       (coalesce(naive, 0) - opt.objective)::BIGINT AS gap
FROM opt LEFT JOIN naive USING (plant_id)
"""
