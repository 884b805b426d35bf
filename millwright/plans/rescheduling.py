"""Jobs that build solve inputs and reassign open orders for every plant at once."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.operators import disruptions as D
from millwright.operators import scheduling as S
from millwright.operators import outlook, state
from millwright.operators.replay import replay_solves
from millwright.plans import job
from millwright.plans.training import runs_of
from millwright.session import run_dir
from millwright.sources.tables import Tables

log = logging.getLogger(__name__)

SCENARIO_CAPS = (10, 30, 60)
SCENARIO_HORIZONS = (480, 600, 960)


class SolveInputs:
    """Plant clocks, current machines with job lengths and open orders with due times.

    Job lengths use the per-type mean run length over all runs (or the given ``minutes``),
    the value the cycle-time model converges to with machine type as its only feature.
    They are derived on first use, so jobs about orders alone never compute runs.

    The per-plant clocks, per-machine state and per-order candidates (one row per entity,
    far smaller than the histories) are persisted, as a solve reads them several times; a
    lost block is recomputed from the histories.
    """

    def __init__(self, t: Tables, minutes: S.TypeMinutes | None = None):
        self._t = t
        self._minutes = minutes
        keep = StorageLevel.MEMORY_AND_DISK
        self.now = state.reference_now(
            t.machine_status_log, t.order_status_log, t.material_log
        ).persist(keep)
        self.machines = state.current_machines(t.machine_status_log).persist(keep)
        self.available = state.available_machines(self.machines)
        self.open_orders = state.open_orders(state.current_orders(t.order_status_log))
        self.orders_due = S.orders_with_due_dates(
            self.open_orders, state.latest_due_dates(t.material_log), self.now
        )
        self.candidates = S.order_candidates(self.orders_due).persist(keep)
        self._durations = None

    def release(self) -> None:
        """Frees what is persisted, once the results that read it are written."""
        for kept in (self.now, self.machines, self.candidates, self._durations):
            if kept is not None:
                kept.unpersist()

    @property
    def durations(self) -> DataFrame:
        if self._durations is None:
            if self._minutes is None:
                self._minutes = S.TypeMinutes.from_runs(runs_of(self._t))
            self._durations = S.machine_job_durations(
                self._minutes.joined(self.available), F.col("type_minutes")
            ).persist(StorageLevel.MEMORY_AND_DISK)
        return self._durations


def solve_inputs(t: Tables, minutes: S.TypeMinutes | None = None) -> SolveInputs:
    return SolveInputs(t, minutes)


@job
def orders_with_due_dates(spark: SparkSession, base: str) -> DataFrame:
    """Open orders with their due time and whether it is a real due date."""
    return solve_inputs(Tables(spark, base)).orders_due.drop("now")


@job
def order_weights(spark: SparkSession, base: str) -> DataFrame:
    """Priority rank and tardiness weight of each open order."""
    t = Tables(spark, base)
    return S.order_weights(state.open_orders(state.current_orders(t.order_status_log)))


@job
def due_minutes(spark: SparkSession, base: str, horizon: int = S.DEFAULT_HORIZON) -> DataFrame:
    """Minutes to each open order's due time, clamped to the horizon."""
    o = solve_inputs(Tables(spark, base)).orders_due
    return o.select(
        "plant_id", "order_id", S.due_minutes(F.col("due_at"), F.col("now"), horizon).alias("due_minutes")
    )


@job
def machine_changeover(spark: SparkSession, base: str) -> DataFrame:
    """Changeover minutes of every current machine."""
    return S.machine_changeover(state.current_machines(Tables(spark, base).machine_status_log))


@job
def machine_job_durations(spark: SparkSession, base: str) -> DataFrame:
    """Job minutes on each available machine."""
    return solve_inputs(Tables(spark, base)).durations


@job
def select_orders(spark: SparkSession, base: str, cap: int = S.DEFAULT_CAP) -> DataFrame:
    """At most ``cap`` open orders per plant for the solve."""
    return S.select_orders(solve_inputs(Tables(spark, base)).candidates, cap)


@job
def due_date_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Selected orders with a real due date, per plant."""
    return S.due_date_coverage(S.select_orders(solve_inputs(Tables(spark, base)).candidates))


@job
def promise_dates(spark: SparkSession, base: str) -> DataFrame:
    """When each open order can be expected if plants work off their whole backlog."""
    i = solve_inputs(Tables(spark, base))
    return outlook.promise_dates(i.candidates, i.durations)


@job
def candidate_assignments(spark: SparkSession, base: str) -> DataFrame:
    """Every selected order with every available machine of its plant."""
    i = solve_inputs(Tables(spark, base))
    return S.candidate_assignments(S.select_orders(i.candidates), i.durations)


@job
def machine_slots(spark: SparkSession, base: str, horizon: int = S.DEFAULT_HORIZON) -> DataFrame:
    """All slots of the available machines, ranked per plant."""
    return S.machine_slots(solve_inputs(Tables(spark, base)).durations, horizon)


def _status(i: SolveInputs, selected: DataFrame, horizon: int) -> DataFrame:
    return S.schedule_status(
        i.now.select("plant_id"),
        S.count_per(selected, ["plant_id"], "orders"),
        S.count_per(i.machines, ["plant_id"], "machines"),
        S.count_per(i.available, ["plant_id"], "available"),
        S.slot_counts(i.durations, horizon),
    )


@job
def schedule_status(spark: SparkSession, base: str) -> DataFrame:
    """Whether each plant can be scheduled, with the counts that decide it."""
    i = solve_inputs(Tables(spark, base))
    return _status(i, S.select_orders(i.candidates), S.DEFAULT_HORIZON)


def _assignment(i: SolveInputs, cap: int, horizon: int) -> tuple[DataFrame, DataFrame]:
    selected = S.select_orders(i.candidates, cap, horizon)
    slots = S.first_slots(i.durations, cap, horizon)
    return selected, S.assign_orders(selected, slots)


@job
def assign_orders(spark: SparkSession, base: str) -> DataFrame:
    """Each selected order's machine and end minute at minimum weighted tardiness."""
    _, a = _assignment(solve_inputs(Tables(spark, base)), S.DEFAULT_CAP, S.DEFAULT_HORIZON)
    return a.drop("objective")


@job
def weighted_tardiness(spark: SparkSession, base: str) -> DataFrame:
    """Optimal weighted tardiness per solvable plant."""
    _, a = _assignment(solve_inputs(Tables(spark, base)), S.DEFAULT_CAP, S.DEFAULT_HORIZON)
    return S.weighted_tardiness(a)


@job
def rush_first_gap(spark: SparkSession, base: str) -> DataFrame:
    """How far the rush-first, earliest-slot schedule is from the optimum, per plant."""
    i = solve_inputs(Tables(spark, base))
    selected, a = _assignment(i, S.DEFAULT_CAP, S.DEFAULT_HORIZON)
    naive = S.naive_tardiness(selected, S.first_slots(i.durations, S.DEFAULT_CAP))
    opt = S.weighted_tardiness(a).select("plant_id", F.col("objective").alias("optimal"))
    g = opt.join(naive, "plant_id", "left")
    return g.select(
        "plant_id",
        F.coalesce("naive", F.lit(0)).cast("long").alias("naive"),
        "optimal",
        (F.coalesce("naive", F.lit(0)) - F.col("optimal")).cast("long").alias("gap"),
    )


def reschedule(
    i: SolveInputs, cap: int = S.DEFAULT_CAP, horizon: int = S.DEFAULT_HORIZON
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The schedule rows with their plant's objective, the per-plant status and coverage."""
    selected, a = _assignment(i, cap, horizon)
    return a, _status(i, selected, horizon), S.due_date_coverage(selected)


def store_plant_report(status: DataFrame, coverage: DataFrame, out: str) -> None:
    """Writes every plant's status and due-date coverage as tables under ``out``."""
    status.write.parquet(f"{out}/plant_status")
    coverage.write.parquet(f"{out}/due_date_coverage")
    log.info("status and due-date coverage of every plant: %s", out)


@job
def reschedule_all_plants(spark: SparkSession, base: str) -> DataFrame:
    """From the histories to a new optimal schedule for every plant.

    The status and due-date coverage of each plant are stored beside it in the shared folder.
    """
    inputs = solve_inputs(Tables(spark, base))
    schedule, status, coverage = reschedule(inputs)
    out = run_dir(spark, "reschedule")
    store_plant_report(status, coverage, out)
    schedule.write.parquet(f"{out}/schedule")
    inputs.release()
    return spark.read.schema(schedule.schema).parquet(f"{out}/schedule")


@job
def schedule_update_rows(spark: SparkSession, base: str) -> DataFrame:
    """The new schedules as update rows stamped with the trigger and one solve time."""
    t = Tables(spark, base)
    schedule, _, _ = reschedule(solve_inputs(t))
    trig = D.latest_disruption(D.detect_disruptions(t.machine_status_log, t.material_log))
    return (
        schedule.join(trig, "plant_id", "left")
        .select(
            "plant_id",
            "order_id",
            "machine_id",
            "end_minutes",
            "tardy_minutes",
            "triggered_by",
            F.nullif(F.col("trigger_detail"), F.lit("")).alias("trigger_detail"),
            F.date_trunc("second", F.current_timestamp()).alias("solved_at"),
        )
    )


@job
def replay_trigger_solves(spark: SparkSession, base: str) -> DataFrame:
    """The outcome of every reschedule trigger in the history, from the plant's state at that moment."""
    t = Tables(spark, base)
    fired = D.debounce(D.detect_disruptions(t.machine_status_log, t.material_log))
    path = f"{run_dir(spark, 'replay')}/triggers"
    fired.write.parquet(path)
    fired = spark.read.schema(fired.schema).parquet(path)
    minutes = S.TypeMinutes.from_runs(runs_of(t))
    return replay_solves(fired, t.machine_status_log, t.order_status_log, t.material_log, minutes)


@job
def reschedule_scenarios(spark: SparkSession, base: str) -> DataFrame:
    """Every plant solved under each order cap and horizon of the what-if grid."""
    i = solve_inputs(Tables(spark, base))
    return scenarios(i, SCENARIO_CAPS, SCENARIO_HORIZONS)


def scenarios(i: SolveInputs, caps, horizons) -> DataFrame:
    """Status, counts and optimal objective per (cap, horizon, plant)."""
    max_cap = max(caps)
    keys = ["cap", "horizon", "plant_id"]
    grid = F.array(*[F.struct(F.lit(c).alias("cap"), F.lit(h).alias("horizon")) for c in caps for h in horizons])
    ranked = S.select_orders(i.candidates, max_cap).drop("due_minutes")
    with_due = i.candidates.select("plant_id", "order_id", "now")
    sel = (
        ranked.join(with_due, ["plant_id", "order_id"])
        .select("*", F.explode(grid).alias("_sc"))
        .select("*", F.col("_sc.cap").alias("cap"), F.col("_sc.horizon").alias("horizon"))
        .filter(F.col("pick_rank") <= F.col("cap"))
        .withColumn("due_minutes", S.due_minutes(F.col("due_at"), F.col("now"), F.col("horizon")))
        .drop("_sc", "now")
    )
    slots = None
    counts = None
    for h in horizons:
        s = S.first_slots(i.durations, max_cap, h).withColumn("horizon", F.lit(h))
        n = S.slot_counts(i.durations, h).withColumn("horizon", F.lit(h))
        slots = s if slots is None else slots.unionByName(s)
        counts = n if counts is None else counts.unionByName(n)
    slots = slots.select("*", F.explode(F.array(*[F.lit(c) for c in caps])).alias("cap")).filter(
        F.col("slot_rank") <= F.col("cap")
    )
    a = S.assign_orders(sel, slots, keys)
    plants = i.now.select("plant_id", F.explode(grid).alias("_sc")).select(
        F.col("_sc.cap").alias("cap"), F.col("_sc.horizon").alias("horizon"), "plant_id"
    )
    st = S.schedule_status(
        plants,
        S.count_per(sel, keys, "orders"),
        S.count_per(i.machines, ["plant_id"], "machines"),
        S.count_per(i.available, ["plant_id"], "available"),
        counts,
    )
    obj = S.weighted_tardiness(a, keys).drop("orders")
    out = st.join(obj, keys, "left")
    return out.select(
        F.col("cap").cast("int"),
        F.col("horizon").cast("int"),
        "plant_id",
        "status",
        "orders",
        "slots",
        F.when(F.col("status") == "optimal", F.col("objective")).alias("objective"),
    )
