"""Solve inputs against DuckDB, and the interleaving solve against exhaustive search."""

import itertools
import random

import pytest

from millwright.operators import scheduling as S
from millwright.plans import rescheduling as RS
from tests.compare import assert_same, duck

CASES = [
    (RS.orders_with_due_dates, S.ORDERS_WITH_DUE_DATES_SQL),
    (RS.order_weights, S.ORDER_WEIGHTS_SQL),
    (RS.due_minutes, S.DUE_MINUTES_SQL),
    (RS.machine_changeover, S.MACHINE_CHANGEOVER_SQL),
    (RS.machine_job_durations, S.MACHINE_JOB_DURATIONS_SQL),
    (RS.select_orders, S.SELECT_ORDERS_SQL),
    (RS.due_date_coverage, S.DUE_DATE_COVERAGE_SQL),
    (RS.candidate_assignments, S.CANDIDATE_ASSIGNMENTS_SQL),
    (RS.machine_slots, S.MACHINE_SLOTS_SQL),
    (RS.schedule_status, S.SCHEDULE_STATUS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_inputs_match_duckdb(spark, request, folder, fn, sql):
    base = request.getfixturevalue(folder)
    assert_same(fn(spark, base), duck(base), sql)


def brute_force(orders, durations, horizon):
    """Least weighted tardiness over every machine choice and every order per machine."""
    best = None
    n = len(orders)
    for machines in itertools.product(range(len(durations)), repeat=n):
        cost = 0
        ok = True
        for m, d in enumerate(durations):
            mine = [orders[i] for i in range(n) if machines[i] == m]
            if len(mine) * d > horizon:
                ok = False
                break
            # on one machine, order by due time is optimal within a weight mix only by search
            best_m = None
            for perm in itertools.permutations(mine):
                c = sum(w * max(0, (k + 1) * d - due) for k, (w, due) in enumerate(perm))
                best_m = c if best_m is None else min(best_m, c)
            cost += best_m or 0
        if ok:
            best = cost if best is None else min(best, cost)
    return best


def solve(orders, durations, horizon):
    ends = sorted(k * d for d in durations for k in range(1, horizon // d + 1))
    if len(ends) < len(orders):
        return None
    heavy = sorted(due for w, due in orders if w == 3)
    light = sorted(due for w, due in orders if w == 1)
    obj, _ = S.interleave_schedule(heavy, light, ends[: len(orders)], 3, 1)
    return obj


def test_hand_cases():
    # one 60-minute machine: urgent due 600, normal due 60 -> normal first, objective 0
    assert solve([(3, 600), (1, 60)], [60], 600) == 0
    # machines of 60 and 80: urgent due 60 and 600, normal due 0 and 90 -> 110
    assert solve([(3, 60), (3, 600), (1, 0), (1, 90)], [60, 80], 600) == 110
    # one 60-minute machine fits 10 orders, not 11
    assert solve([(1, 0)] * 10, [60], 600) is not None
    assert solve([(1, 0)] * 11, [60], 600) is None
    assert solve([(1, 0)], [601], 600) is None


def test_matches_exhaustive_search():
    rng = random.Random(7)
    for _ in range(300):
        n = rng.randint(1, 5)
        durations = [rng.randint(20, 250) for _ in range(rng.randint(1, 3))]
        orders = [(rng.choice([1, 3]), rng.randint(0, 600)) for _ in range(n)]
        assert solve(orders, durations, 600) == brute_force(orders, durations, 600)


def test_assignment_obeys_rules(spark, sf001):
    a = RS.reschedule_all_plants(spark, sf001).toPandas()
    durations = RS.machine_job_durations(spark, sf001).toPandas()
    selected = RS.select_orders(spark, sf001).toPandas()
    status = RS.schedule_status(spark, sf001).toPandas()
    optimal = set(status.loc[status.status == "optimal", "plant_id"])
    assert set(a.plant_id) == optimal
    sel = selected[selected.plant_id.isin(optimal)]
    assert len(a) == len(sel)
    assert not a.duplicated(["plant_id", "order_id"]).any()
    job = durations.set_index(["plant_id", "machine_id"]).job_minutes
    due = sel.set_index(["plant_id", "order_id"]).due_minutes
    for (plant, machine), g in a.groupby(["plant_id", "machine_id"]):
        d = job[(plant, machine)]
        ends = sorted(g.end_minutes)
        assert ends[-1] <= 600 and ends[0] >= d
        assert all(b - x >= d for x, b in zip(ends, ends[1:]))
    for r in a.itertuples():
        assert r.tardy_minutes == max(0, r.end_minutes - due[(r.plant_id, r.order_id)])
    per_plant = a.assign(c=a.weight * a.tardy_minutes).groupby("plant_id")
    assert (per_plant.c.sum() == per_plant.objective.max()).all()


@pytest.mark.parametrize(
    "fn,sql",
    [(RS.weighted_tardiness, S.WEIGHTED_TARDINESS_SQL), (RS.rush_first_gap, S.RUSH_FIRST_GAP_SQL)],
    ids=["weighted_tardiness", "rush_first_gap"],
)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_objective_matches_recursive_sql(spark, request, folder, fn, sql):
    base = request.getfixturevalue(folder)
    assert_same(fn(spark, base), duck(base), sql)


def test_mean_run_lengths_read_the_runs_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    rows = spark.createDataFrame([("mill", 10.0), ("mill", 20.0), (None, 5.0)], "type string, duration_minutes double")
    minutes = S.TypeMinutes.from_runs(rows.mapInPandas(count, rows.schema))
    machines = spark.createDataFrame([(1, "mill"), (2, "saw")], "machine_id long, type string")
    assert {r.machine_id: r.type_minutes for r in minutes.joined(machines).collect()} == {1: 15.0, 2: 5.0}
    assert seen.value == 3
