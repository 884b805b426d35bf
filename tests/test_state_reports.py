"""Current state, reports and runs against DuckDB statements of the same results."""

import pytest

from millwright.operators import outlook, performance, reports, runs, state
from millwright.plans import ingestion, reporting, rescheduling, training
from millwright.sources import history
from tests.compare import assert_same, duck

CASES = [
    (reporting.current_machines, state.CURRENT_MACHINES_SQL, False),
    (reporting.current_orders, state.CURRENT_ORDERS_SQL, False),
    (reporting.latest_due_dates, state.LATEST_DUE_DATES_SQL, False),
    (reporting.reference_now, state.REFERENCE_NOW_SQL, False),
    (reporting.event_timeline, state.EVENT_TIMELINE_SQL, False),
    (reporting.open_orders, state.OPEN_ORDERS_SQL, False),
    (reporting.available_machines, state.AVAILABLE_MACHINES_SQL, False),
    (reporting.with_reference_now, state.WITH_REFERENCE_NOW_SQL, False),
    (reporting.machine_status_summary, reports.MACHINE_STATUS_SUMMARY_SQL, True),
    (reporting.order_status_summary, reports.ORDER_STATUS_SUMMARY_SQL, True),
    (reporting.machine_status_list, reports.MACHINE_STATUS_LIST_SQL, True),
    (reporting.tardiness_trend, reports.TARDINESS_TREND_SQL, True),
    (reporting.numbered_batches, reports.NUMBERED_BATCHES_SQL, False),
    (reporting.recent_reschedules, reports.RECENT_RESCHEDULES_SQL, False),
    (reporting.dashboard_kpis, reports.DASHBOARD_KPIS_SQL, False),
    (reporting.plant_state_snapshot, reports.PLANT_STATE_SNAPSHOT_SQL, False),
    (reporting.audit_schedule, reports.AUDIT_SCHEDULE_SQL, False),
    (reporting.operator_availability_by_shift, reports.OPERATOR_AVAILABILITY_BY_SHIFT_SQL, False),
    (reporting.machine_downtime_by_reason, reports.MACHINE_DOWNTIME_BY_REASON_SQL, False),
    (reporting.order_lead_times, performance.ORDER_LEAD_TIMES_SQL, False),
    (reporting.machine_time_use, performance.MACHINE_TIME_USE_SQL, False),
    (reporting.schedule_adherence, performance.SCHEDULE_ADHERENCE_SQL, False),
    (reporting.disruption_response, performance.DISRUPTION_RESPONSE_SQL, False),
    (reporting.schedule_changes, outlook.SCHEDULE_CHANGES_SQL, False),
    (rescheduling.promise_dates, outlook.PROMISE_DATES_SQL, False),
    (ingestion.compact_histories, history.COMPACTION_REPORT_SQL, False),
    (training.status_transitions, runs.STATUS_TRANSITIONS_SQL, False),
    (training.machine_runs, runs.MACHINE_RUNS_SQL, False),
    (training.training_profile, runs.TRAINING_PROFILE_SQL, False),
    (training.mean_run_minutes_by_type, runs.MEAN_RUN_MINUTES_BY_TYPE_SQL, False),
    (training.breakdown_rate_by_type, runs.BREAKDOWN_RATE_BY_TYPE_SQL, False),
]


@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb(spark, request, folder, fn, sql, ordered):
    base = request.getfixturevalue(folder)
    assert_same(fn(spark, base), duck(base), sql, ordered=ordered)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_repair_estimates_match_duckdb(spark, request, folder):
    base = request.getfixturevalue(folder)
    found = {(r.type, r.reason): list(r[2:]) for r in reporting.repair_estimate_accuracy(spark, base).collect()}
    wanted = {r[:2]: list(r[2:]) for r in duck(base).execute(outlook.REPAIR_ESTIMATE_ACCURACY_SQL).fetchall()}
    assert found.keys() == wanted.keys()
    assert all(found[k] == pytest.approx(wanted[k]) for k in found)
