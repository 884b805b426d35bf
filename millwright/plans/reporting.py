"""Jobs for current state and the dashboard reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwright.operators import disruptions, outlook, performance, reports, state
from millwright.plans import job
from millwright.sources.tables import Tables


@job
def current_machines(spark: SparkSession, base: str) -> DataFrame:
    """Current status and last known type of every machine."""
    return state.current_machines(Tables(spark, base).machine_status_log)


@job
def current_orders(spark: SparkSession, base: str) -> DataFrame:
    """Latest status and priority of every work order."""
    return state.current_orders(Tables(spark, base).order_status_log)


@job
def latest_due_dates(spark: SparkSession, base: str) -> DataFrame:
    """Most recently reported due date per order."""
    return state.latest_due_dates(Tables(spark, base).material_log)


def _clock(t: Tables) -> DataFrame:
    return state.reference_now(t.machine_status_log, t.order_status_log, t.material_log)


@job
def reference_now(spark: SparkSession, base: str) -> DataFrame:
    """Each plant's data-derived clock."""
    return _clock(Tables(spark, base))


@job
def event_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Machine, work-order and material event times in one list."""
    t = Tables(spark, base)
    return state.event_timeline(t.machine_status_log, t.order_status_log, t.material_log)


@job
def open_orders(spark: SparkSession, base: str) -> DataFrame:
    """Orders whose latest status is queued or in_progress."""
    return state.open_orders(state.current_orders(Tables(spark, base).order_status_log))


@job
def available_machines(spark: SparkSession, base: str) -> DataFrame:
    """Machines whose latest status is not down."""
    return state.available_machines(state.current_machines(Tables(spark, base).machine_status_log))


@job
def with_reference_now(spark: SparkSession, base: str) -> DataFrame:
    """Every open order with its plant's clock."""
    t = Tables(spark, base)
    orders = state.open_orders(state.current_orders(t.order_status_log))
    return state.with_reference_now(orders.select("plant_id", "order_id"), _clock(t))


@job
def machine_status_summary(spark: SparkSession, base: str) -> DataFrame:
    """Machines per current status and plant."""
    return reports.status_summary(state.current_machines(Tables(spark, base).machine_status_log))


@job
def order_status_summary(spark: SparkSession, base: str) -> DataFrame:
    """Orders per current status and plant, completed ones included."""
    return reports.status_summary(state.current_orders(Tables(spark, base).order_status_log))


@job
def machine_status_list(spark: SparkSession, base: str) -> DataFrame:
    """Every machine with status and type, sorted by plant and machine."""
    return reports.machine_status_list(
        state.current_machines(Tables(spark, base).machine_status_log)
    )


@job
def tardiness_trend(spark: SparkSession, base: str) -> DataFrame:
    """Unweighted tardiness and size of every reschedule batch."""
    return reports.tardiness_trend(Tables(spark, base).schedule_log)


@job
def numbered_batches(spark: SparkSession, base: str) -> DataFrame:
    """Each plant's batches numbered 1..n in time order."""
    return reports.numbered_batches(reports.tardiness_trend(Tables(spark, base).schedule_log))


@job
def recent_reschedules(spark: SparkSession, base: str, limit: int = 25) -> DataFrame:
    """The newest schedule rows of each plant."""
    return reports.recent_reschedules(Tables(spark, base).schedule_log, limit)


@job
def dashboard_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Headline figures per plant."""
    t = Tables(spark, base)
    return reports.dashboard_kpis(t.machine_status_log, t.order_status_log, t.schedule_log)


@job
def plant_state_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Per plant readiness for a solve."""
    t = Tables(spark, base)
    return reports.plant_state_snapshot(
        _clock(t),
        state.current_machines(t.machine_status_log),
        state.open_orders(state.current_orders(t.order_status_log)),
        state.latest_due_dates(t.material_log),
    )


@job
def audit_schedule(spark: SparkSession, base: str) -> DataFrame:
    """Published schedule batches checked against the rules and known ids."""
    t = Tables(spark, base)
    return reports.audit_schedule(t.schedule_log, t.order_status_log, t.machine_status_log)


@job
def operator_availability_by_shift(spark: SparkSession, base: str) -> DataFrame:
    """Available and absent operators per plant, day and shift."""
    return reports.operator_availability_by_shift(Tables(spark, base).operator_log)


@job
def machine_downtime_by_reason(spark: SparkSession, base: str) -> DataFrame:
    """Breakdowns and expected repair minutes per plant and reason."""
    return reports.machine_downtime_by_reason(Tables(spark, base).machine_status_log)


@job
def order_lead_times(spark: SparkSession, base: str) -> DataFrame:
    """How long orders take from queued to complete, per plant and priority."""
    return performance.order_lead_times(Tables(spark, base).order_status_log)


@job
def machine_time_use(spark: SparkSession, base: str) -> DataFrame:
    """Running, idle and down minutes of every machine and UTC day."""
    t = Tables(spark, base)
    return performance.machine_time_use(t.machine_status_log, _clock(t))


@job
def schedule_adherence(spark: SparkSession, base: str) -> DataFrame:
    """Whether completed orders kept to their last published schedule."""
    t = Tables(spark, base)
    return performance.schedule_adherence(t.schedule_log, t.order_status_log)


@job
def disruption_response(spark: SparkSession, base: str) -> DataFrame:
    """How long disruptions waited for a new schedule, and how many got none."""
    t = Tables(spark, base)
    found = disruptions.detect_disruptions(t.machine_status_log, t.material_log)
    return performance.disruption_response(found, t.schedule_log)


@job
def schedule_changes(spark: SparkSession, base: str) -> DataFrame:
    """How much each new schedule overturns its plant's previous one."""
    t = Tables(spark, base)
    return outlook.schedule_changes(t.schedule_log, t.order_status_log)


@job
def repair_estimate_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """How far announced repair times can be trusted, per machine type and reason."""
    return outlook.repair_estimate_accuracy(Tables(spark, base).machine_status_log)
