"""Hand-built cases for the semantic edges of each operator (rows made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from millwright.functions.lookups import changeover_minutes
from millwright.functions.time import parse_due_date, parse_event_time
from millwright.operators import features as FE
from millwright.operators import runs as R
from millwright.operators import scheduling as S
from millwright.operators import state
from millwright.sources import history, messages

MACHINE = "plant_id long, machine_id string, status string, type string, event_time timestamp, seq long"
ORDER = "plant_id long, order_id string, status string, priority string, event_time timestamp, seq long"
T0 = dt.datetime(2026, 8, 18, 6, 0, 0)


def at(minutes=0, seconds=0):
    return T0 + dt.timedelta(minutes=minutes, seconds=seconds)


def machines(spark, rows):
    return spark.createDataFrame(rows, MACHINE)


def test_idle_machine_keeps_last_type(spark):
    h = machines(spark, [(1, "M-1", "running", "CNC", at(0), 1), (1, "M-1", "idle", None, at(5), 2)])
    (r,) = state.current_machines(h).collect()
    assert (r.status, r.type) == ("idle", "CNC")


def test_only_down_machine_has_no_type_and_default_changeover(spark):
    h = machines(spark, [(1, "M-9", "down", None, at(0), 1)])
    cur = state.current_machines(h)
    (r,) = cur.select("type", changeover_minutes(F.col("type")).alias("c")).collect()
    assert r.type is None and r.c == 15
    (e,) = FE.encode_for_inference(cur, ["CNC", "Press"]).collect()
    assert list(e.features) == [0, 0]


def test_same_second_higher_seq_wins(spark):
    h = machines(spark, [(1, "M-1", "idle", None, at(1), 8), (1, "M-1", "down", None, at(1), 7)])
    (r,) = state.current_machines(h).collect()
    assert r.status == "idle"


def test_late_complete_wins_and_is_not_open(spark):
    o = spark.createDataFrame(
        [(1, "O-1", "complete", "normal", at(180), 1), (1, "O-1", "queued", "normal", at(60), 2)], ORDER
    )
    cur = state.current_orders(o)
    assert cur.first().status == "complete"
    assert state.open_orders(cur).count() == 0


def test_latest_reported_due_date_wins_even_if_earlier(spark):
    m = spark.createDataFrame(
        [
            (1, "O-1", "rush_escalation", dt.date(2026, 8, 25), at(0), 1),
            (1, "O-1", "due_date_update", dt.date(2026, 8, 20), at(10), 2),
        ],
        "plant_id long, order_id string, event string, due_date date, event_time timestamp, seq long",
    )
    assert state.latest_due_dates(m).first().due_date == dt.date(2026, 8, 20)


def test_runs_count_minute_boundaries_and_labels(spark):
    h = machines(
        spark,
        [
            (1, "A", "running", "CNC", dt.datetime(2026, 8, 18, 6, 0, 59), 1),
            (1, "A", "idle", None, dt.datetime(2026, 8, 18, 6, 1, 1), 2),
            (1, "B", "running", "Weld", at(0), 3),
            (1, "B", "down", None, at(10), 4),
            (1, "B", "idle", None, at(20), 5),
            (1, "B", "running", "Weld", at(30), 6),
            (1, "C", "running", "Paint", at(0), 7),
            (1, "C", "running", "Paint", at(0), 7),
            (1, "C", "idle", None, at(40), 8),
            (1, "C", "idle", None, at(40), 8),
        ],
    )
    runs = {r.machine_id: r for r in R.machine_runs(R.status_transitions(h)).collect()}
    assert set(runs) == {"A", "B", "C"}
    assert (runs["A"].duration_minutes, runs["A"].ended_in_breakdown) == (1, 0)
    assert (runs["B"].duration_minutes, runs["B"].ended_in_breakdown) == (10, 1)
    assert runs["C"].duration_minutes == 40 and runs["C"].type == "Paint"


def test_previous_row_crosses_day_buckets(spark):
    h = machines(
        spark,
        [
            (1, "A", "running", "CNC", dt.datetime(2026, 8, 18, 23, 50), 1),
            (1, "A", "idle", None, dt.datetime(2026, 8, 21, 0, 10), 2),
        ],
    )
    (r,) = R.machine_runs(R.status_transitions(h)).collect()
    assert r.duration_minutes == 2 * 24 * 60 + 20


def test_due_fallback_and_clamping(spark):
    now = spark.createDataFrame([(1, at(0))], "plant_id long, now timestamp")
    o = spark.createDataFrame(
        [(1, "O-1", "queued", "normal"), (1, "O-2", "queued", "rush"), (1, "O-3", "queued", "high")],
        "plant_id long, order_id string, status string, priority string",
    )
    due = spark.createDataFrame(
        [(1, "O-2", dt.date(2026, 8, 17)), (1, "O-3", dt.date(2026, 8, 18))],
        "plant_id long, order_id string, due_date date",
    )
    w = S.orders_with_due_dates(o, due, now)
    rows = {r.order_id: r for r in w.select("*", S.due_minutes(F.col("due_at"), F.col("now"), 600).alias("m")).collect()}
    assert rows["O-1"].has_real_due_date is False and rows["O-1"].m == 600
    assert rows["O-1"].due_at == at(24 * 60)
    assert rows["O-2"].m == 0
    # due at midnight of the same day: already past at 06:00
    assert rows["O-3"].m == 0


def test_due_minutes_round_down(spark):
    df = spark.createDataFrame([(at(0), at(90, 54))], "now timestamp, due_at timestamp")
    assert df.select(S.due_minutes(F.col("due_at"), F.col("now"), 600)).first()[0] == 90


def test_job_minutes_round_half_to_even(spark):
    m = spark.createDataFrame(
        [(1, "M-1", "CNC", "idle"), (1, "M-2", "Drill", "idle")],
        "plant_id long, machine_id string, type string, status string",
    )
    d = {r.machine_id: r.job_minutes for r in S.machine_job_durations(m, F.lit(47.5)).collect()}
    assert d == {"M-1": 62, "M-2": 62}
    d = {r.machine_id: r.job_minutes for r in S.machine_job_durations(m, F.lit(48.5)).collect()}
    assert d == {"M-1": 64, "M-2": 64}


def test_select_keeps_cap_and_ranks_high_as_normal(spark):
    now = at(0)
    rows = [(1, f"O-{i:02d}", "normal", now + dt.timedelta(hours=i), True, now) for i in range(30)]
    rows.append((1, "O-99", "high", now, True, now))
    rows.append((1, "O-98", "rush", now + dt.timedelta(days=3), True, now))
    c = spark.createDataFrame(
        rows, "plant_id long, order_id string, priority string, due_at timestamp, has_real_due_date boolean, now timestamp"
    )
    sel = S.select_orders(S.order_candidates(c), 30).orderBy("pick_rank").collect()
    assert len(sel) == 30
    assert sel[0].order_id == "O-98"
    assert sel[1].order_id in ("O-00", "O-99")
    assert {r.order_id for r in sel}.isdisjoint({"O-29"})


def test_slot_guard_and_ranks(spark):
    d = spark.createDataFrame(
        [(1, "M-1", 601), (1, "M-2", 300), (1, "M-3", 200)], "plant_id long, machine_id string, job_minutes int"
    )
    slots = S.machine_slots(d).orderBy("slot_rank").collect()
    assert [(s.machine_id, s.end_minutes, s.slot_rank) for s in slots] == [
        ("M-3", 200, 1),
        ("M-2", 300, 2),
        ("M-3", 400, 3),
        ("M-2", 600, 4),
        ("M-3", 600, 5),
    ]
    assert S.slot_counts(d).first().slots == 5


def test_assignment_prefers_normal_first_when_it_pays(spark):
    sel = spark.createDataFrame(
        [(1, "R", 1, 3, 600), (1, "N", 2, 1, 60)],
        "plant_id long, order_id string, pick_rank int, weight int, due_minutes int",
    )
    slots = spark.createDataFrame(
        [(1, "M-1", 60, 1), (1, "M-1", 120, 2)], "plant_id long, machine_id string, end_minutes int, slot_rank int"
    )
    a = {r.order_id: r for r in S.assign_orders(sel, slots).collect()}
    assert a["N"].end_minutes == 60 and a["R"].end_minutes == 120
    assert a["N"].objective == 0


def test_malformed_machine_messages_are_quarantined(spark):
    # made-up messages: broken JSON, a bare array, an empty object, a bad time, a good one
    vals = [b"{oops", b"[1]", b"{}", b'{"machine_id": "M-1", "status": "idle", "event_time": "junk"}',
            b'{"machine_id": "M-1", "status": "idle", "event_time": "2026-08-18T08:03:12.987654+02:00"}',
            b'{"machine_id": "M-1", "status": "idle", "event_time": "2026-08-18T08:03:12"}',
            b"\xff\xfe"]
    msgs = spark.createDataFrame(
        [(i, "machine.status", 1, v) for i, v in enumerate(vals)], "msg_id long, topic string, plant_id long, value binary"
    )
    checked = {r.msg_id: r for r in messages.checked(msgs, "machine.status").collect()}
    assert [checked[i].error for i in range(7)] == [
        "undecodable", "undecodable", "missing_field", "bad_time", None, "bad_time", "undecodable"
    ]
    assert checked[4].event_time == dt.datetime(2026, 8, 18, 6, 3, 12)


def test_time_parsing(spark):
    df = spark.createDataFrame([("2026-08-18T08:03:12.987654+02:00", "2026-02-30")], "t string, d string")
    r = df.select(parse_event_time(F.col("t")).alias("t"), parse_due_date(F.col("d")).alias("d")).first()
    assert r.t == dt.datetime(2026, 8, 18, 6, 3, 12) and r.d is None


def test_retention_boundary(spark):
    as_of = dt.datetime(2026, 8, 29)
    h = machines(
        spark,
        [
            (1, "A", "idle", None, as_of - dt.timedelta(days=89), 1),
            (1, "A", "idle", None, as_of - dt.timedelta(days=90), 2),
            (1, "A", "idle", None, as_of - dt.timedelta(days=91), 3),
        ],
    )
    kept = [r.seq for r in history.retained(h, "machine_status_log", as_of).collect()]
    assert kept == [1]


def test_display_labels(spark):
    from millwright.operators import reports

    cur = spark.createDataFrame(
        [(1, "M-007", "in_progress", None), (1, "M-008", "running", "CNC")],
        "plant_id long, machine_id string, status string, type string",
    )
    rows = [tuple(r) for r in reports.machine_board(cur).collect()]
    assert rows == [(1, "M-007", "007", "in progress", "unknown type"), (1, "M-008", "008", "running", "CNC")]


def test_drop_days_refuses_foreign_tables(spark, sf001):
    import pytest

    with pytest.raises(PermissionError):
        history.drop_days(spark, f"{sf001}/machine_status_log.parquet", [dt.date(2026, 5, 1)])
