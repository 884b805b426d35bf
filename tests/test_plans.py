"""Physical plans keep the properties that matter at scale."""

from millwright.plans import reporting, rescheduling, triggers


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_per_plant_is_limited_before_the_shuffle(spark, sf001):
    p = plan(reporting.recent_reschedules(spark, sf001))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_disruption_filters_reach_the_scan(spark, sf001):
    p = plan(triggers.detect_disruptions(spark, sf001))
    assert "EqualTo(status,down)" in p
    assert "EqualTo(event,rush_escalation)" in p


def test_latest_state_aggregates_on_the_map_side(spark, sf001):
    p = plan(reporting.current_machines(spark, sf001))
    assert "partial_max_by" in p


def test_scans_read_only_needed_columns(spark, sf001):
    p = plan(reporting.machine_status_summary(spark, sf001))
    assert "reason" not in p and "expected_repair_min" not in p and "ingested_at" not in p


def test_order_selection_limits_per_plant(spark, sf001):
    p = plan(rescheduling.select_orders(spark, sf001))
    assert "WindowGroupLimit" in p
