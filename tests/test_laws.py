"""Laws of the merged machine state, update rows, the what-if grid and the debounce."""

import datetime as dt
import random

import duckdb
import pandas as pd
from millwright.plans import ingestion, rescheduling, triggers


def test_upsert_matches_restatement(spark, sf001):
    got = {(r.plant_id, r.machine_id): r for r in ingestion.upsert_current_machine_state(spark, sf001).collect()}
    log = duckdb.sql(f"SELECT plant_id, machine_id, status, type, event_time, seq FROM '{sf001}/machine_status_log.parquet'").df()
    log["src"] = 0
    good = ingestion.ingest_machine_status(spark, sf001).select(
        "plant_id", "machine_id", "status", "type", "event_time", "seq"
    ).toPandas()
    good["src"] = 1
    log["event_time"] = log.event_time.dt.tz_convert("UTC").dt.tz_localize(None)
    both = pd.concat([log, good], ignore_index=True).sort_values(["event_time", "src", "seq"])
    assert len(got) == both.groupby(["plant_id", "machine_id"]).ngroups
    for key, g in both.groupby(["plant_id", "machine_id"]):
        last = g.iloc[-1]
        typed = g[g.type.notna()]
        r = got[key]
        assert r.status == last.status
        assert r.type == (typed.iloc[-1].type if len(typed) else None)
        assert r.last_event_time == last.event_time.to_pydatetime()


def test_update_rows_carry_latest_trigger(spark, sf001):
    rows = rescheduling.schedule_update_rows(spark, sf001).toPandas()
    plan = rescheduling.reschedule_all_plants(spark, sf001).toPandas()
    assert len(rows) == len(plan)
    assert (rows.groupby("plant_id").solved_at.nunique() == 1).all()
    dis = triggers.detect_disruptions(spark, sf001).toPandas().sort_values(["event_time", "seq"])
    latest = dis.groupby("plant_id").tail(1).set_index("plant_id")
    for r in rows.drop_duplicates("plant_id").itertuples():
        assert r.triggered_by == latest.loc[r.plant_id, "triggered_by"]
        assert r.trigger_detail == latest.loc[r.plant_id, "trigger_detail"]


def test_scenario_grid_contains_default_solve(spark, sf001):
    grid = rescheduling.reschedule_scenarios(spark, sf001).toPandas()
    assert len(grid) == 9 * grid.plant_id.nunique()
    base = grid[(grid.cap == 30) & (grid.horizon == 600)].set_index("plant_id")
    status = rescheduling.schedule_status(spark, sf001).toPandas().set_index("plant_id")
    wt = rescheduling.weighted_tardiness(spark, sf001).toPandas().set_index("plant_id")
    assert (base.status == status.status.reindex(base.index)).all()
    assert (base.orders == status.orders.reindex(base.index)).all()
    assert (base.slots == status.slots.reindex(base.index)).all()
    opt = base[base.status == "optimal"]
    assert (opt.objective == wt.objective.reindex(opt.index)).all()
    assert base[base.status != "optimal"].objective.isna().all()
