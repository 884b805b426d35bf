"""Features, splits and models against per-type statistics computed directly."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from millwright.operators import features as FE
from millwright.operators import models as M
from millwright.plans import ingestion, modeling, reporting, training


@pytest.fixture(scope="module")
def runs(spark, sf001):
    return training.machine_runs(spark, sf001).toPandas()


def type_key(t):
    return None if t is None or (isinstance(t, float) and np.isnan(t)) else t


def test_training_features_one_hot(spark, sf001, runs):
    f = modeling.training_features(spark, sf001).toPandas()
    levels = sorted(t for t in runs.type.dropna().unique())
    assert len(f) == len(runs)
    assert all(list(lv) == levels for lv in f.levels)
    by_key = runs.set_index(["plant_id", "machine_id", "end_seq"]).type
    for r in f.itertuples():
        t = by_key[(r.plant_id, r.machine_id, r.end_seq)]
        assert list(r.features) == [int(t == lv) for lv in levels]


def test_encode_for_inference_unseen_is_zero(spark):
    df = spark.createDataFrame(
        [(1, "M-1", "CNC"), (1, "M-2", None), (1, "M-3", "Drill")], "plant_id long, machine_id string, type string"
    )
    got = {r.machine_id: list(r.features) for r in FE.encode_for_inference(df, ["CNC", "Weld"]).collect()}
    assert got == {"M-1": [1, 0], "M-2": [0, 0], "M-3": [0, 0]}


def test_split_laws(spark, sf001, runs):
    a = modeling.split_runs(spark, sf001).toPandas()
    b = FE.split_runs(training.machine_runs(spark, sf001).repartition(3)).toPandas()
    key = ["plant_id", "machine_id", "end_seq"]
    m = a.merge(b[key + ["is_test"]], on=key)
    assert len(m) == len(a) == len(runs)
    assert (m.is_test_x == m.is_test_y).all()
    assert abs(a.is_test.mean() - 0.2) < 0.01


def test_stratified_quota(spark, sf001):
    s = modeling.stratified_split_runs(spark, sf001).toPandas()
    for _, g in s.groupby("ended_in_breakdown"):
        n = len(g)
        assert int(np.floor(0.2 * n)) <= g.is_test.sum() <= int(np.ceil(0.2 * n))


def per_type(runs, col):
    return runs.assign(t=runs.type.map(type_key)).groupby("t", dropna=False)[col].mean()


def test_cycle_time_predictions_near_means(spark, sf001, runs):
    means = per_type(runs, "duration_minutes")
    for r in modeling.train_cycle_time_model(spark, sf001).collect():
        want = means[r.type] if r.type is not None else means[np.nan]
        assert abs(r.predicted_minutes - want) <= 0.05 * want


def test_breakdown_probabilities_near_rates(spark, sf001, runs):
    rates = per_type(runs, "ended_in_breakdown")
    for r in modeling.train_breakdown_risk_model(spark, sf001).collect():
        want = rates[r.type] if r.type is not None else rates[np.nan]
        assert abs(r.breakdown_probability - want) <= 0.10 * want


def test_mae_near_mean_deviation(spark, sf001, runs):
    means = runs.assign(t=runs.type.map(type_key)).groupby("t", dropna=False).duration_minutes.transform("mean")
    want = (runs.duration_minutes - means).abs().mean()
    got = modeling.evaluate_cycle_time_mae(spark, sf001).first()
    assert abs(got.mae - want) <= 0.05 * want


def auc_of(score, label):
    d = pd.DataFrame({"s": score, "y": label})
    ranks = d.s.rank(method="average")
    pos = d.y == 1
    n1, n0 = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_auc_near_rate_scoring(spark, sf001, runs):
    t = runs.type.map(type_key)
    rate = runs.assign(t=t).groupby("t", dropna=False).ended_in_breakdown.transform("mean")
    want = auc_of(rate, runs.ended_in_breakdown)
    got = modeling.evaluate_breakdown_auc(spark, sf001).first()
    assert abs(got.auc - want) <= 0.03


def test_save_load_roundtrip(spark, sf001):
    r = modeling.model_save_load_roundtrip(spark, sf001).toPandas()
    assert len(r) > 0 and (r.before == r.after).all()


def test_training_report_rows(spark, sf001, runs):
    rep = {r.experiment: r for r in modeling.training_report(spark, sf001).collect()}
    assert set(rep) == {"cycle_time", "breakdown_risk"}
    assert rep["cycle_time"].metric_name == "mae" and rep["breakdown_risk"].metric_name == "auc"
    assert rep["cycle_time"].breakdown_count == runs.ended_in_breakdown.sum()
    assert all(r.n_trees == 50 and r.max_depth == 3 for r in rep.values())


RUNS = "plant_id long, machine_id string, end_seq long, type string, duration_minutes int, ended_in_breakdown int"


@pytest.mark.parametrize(
    "rows, minutes, risk",
    [
        ([], None, None),
        ([(1, "M-1", 1, "CNC", 40, 1)], 40, 1),
        ([(1, "M-1", i, "CNC", 40, 0) for i in range(20)], 40, 0),
        ([(1, "M-1", i, None, 40 + i, i % 2) for i in range(20)], 49.5, 0.5),
    ],
)
def test_models_of_very_little_history(spark, tmp_path, rows, minutes, risk):
    runs = spark.createDataFrame(rows, RUNS)
    split = runs.withColumn("is_test", F.lit(False))
    asked = spark.createDataFrame([("CNC",), (None,), ("new",)], "type string")
    for train, predict, want in ((M.train_cycle_time, M.predict_minutes, minutes), (M.train_breakdown_risk, M.predict_risk, risk)):
        M.save(train(runs, split).model, f"{tmp_path}/{train.__name__}")
        scored = predict(M.load(f"{tmp_path}/{train.__name__}"), asked)
        assert [r[1] for r in scored.collect()] == [want] * 3


def test_training_reads_each_run_once(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    rows = [(1, f"M-{i % 7}", i, ["CNC", "Press", None][i % 3], 30 + i % 5, int(i % 4 == 0)) for i in range(400)]
    runs = spark.createDataFrame(rows, RUNS).mapInPandas(seen, RUNS)
    cycle, split = modeling._cycle(runs)
    found = M.mae(cycle.model, split).first()
    assert read.value == 400
    risk, risk_split = modeling._risk(runs)
    area = M.auc(spark, risk.model, risk_split).first()
    assert read.value == 800
    # the same figures come from the runs one by one
    want = M.mae(cycle.model, FE.split_runs(runs)).first()
    assert (found.test_rows, found.mae) == (want.test_rows, pytest.approx(want.mae))
    want = M.auc(spark, risk.model, FE.stratified_split_runs(runs)).first()
    assert (area.test_rows, area.auc) == (want.test_rows, pytest.approx(want.auc))


def test_saved_model_is_trained_once_per_data(spark, sf001):
    runs = training.machine_runs(spark, sf001)
    found = modeling.predict_cycle_time(spark, sf001).orderBy("plant_id", "machine_id").collect()

    def never(_):
        raise AssertionError("trained again")

    model = modeling.saved_model(runs.repartition(5), "cycle_time", never)
    again = M.predict_minutes(model, reporting.current_machines(spark, sf001)).orderBy("plant_id", "machine_id")
    assert [r.predicted_minutes for r in again.collect()] == [r.predicted_minutes for r in found]
    with pytest.raises(AssertionError, match="trained again"):
        modeling.saved_model(runs.limit(100), "cycle_time", never)


def test_forecast_of_running_machines(spark, sf001):
    found = modeling.forecast_run_ends(spark, sf001).cache()
    now = ingestion.upsert_current_machine_state(spark, sf001).filter("status = 'running'")
    same = ["plant_id", "machine_id", "type"]
    since = found.select(*same, F.col("running_since").alias("last_event_time"))
    assert found.count() > 0 and since.exceptAll(now.select(since.columns)).isEmpty() and found.count() == now.count()
    length = F.unix_micros("expected_end") - F.unix_micros("running_since")
    assert found.filter(F.abs(length / 6e7 - F.col("predicted_minutes")) > 0.01).isEmpty()
    assert found.select("type", "predicted_minutes").distinct().count() == found.select("type").distinct().count()
