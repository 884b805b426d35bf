"""Jobs that encode runs, split them, train, evaluate, save and apply the two models."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright import schemas
from millwright.functions.time import utc_day
from millwright.operators import features as FE
from millwright.operators import models as M
from millwright.operators import state
from millwright.plans import job
from millwright.plans.training import runs_of
from millwright.session import path_exists, run_dir, shared_dir
from millwright.sources import messages
from millwright.sources.tables import Tables

REGISTRY = "fingerprint string, path string"
TRAINED_UNTIL = dt.datetime(2026, 8, 15, tzinfo=dt.timezone.utc)
REPORT_SCHEMA = (
    "run_id string, recorded_at timestamp, experiment string, n_trees int, max_depth int, "
    "training_rows bigint, breakdown_count bigint, metric_name string, metric_value double"
)


def cached_runs(t: Tables) -> DataFrame:
    return runs_of(t).persist(StorageLevel.MEMORY_AND_DISK)


@job
def training_features(spark: SparkSession, base: str) -> DataFrame:
    """Every run with its one-hot type and both labels."""
    runs = cached_runs(Tables(spark, base))
    return FE.training_features(runs, FE.feature_levels(runs))


@job
def encode_for_inference(spark: SparkSession, base: str) -> DataFrame:
    """Every current machine's type in the training layout."""
    t = Tables(spark, base)
    levels = FE.feature_levels(runs_of(t))
    return FE.encode_for_inference(state.current_machines(t.machine_status_log), levels)


@job
def split_runs(spark: SparkSession, base: str) -> DataFrame:
    """Seeded 80/20 split of the runs."""
    return FE.split_runs(runs_of(Tables(spark, base))).select(*FE.RUN_KEY, "is_test")


@job
def stratified_split_runs(spark: SparkSession, base: str) -> DataFrame:
    """Seeded 80/20 split within each breakdown class."""
    runs = cached_runs(Tables(spark, base))
    return FE.stratified_split_runs(runs).select(*FE.RUN_KEY, "ended_in_breakdown", "is_test")


def _cycle(runs: DataFrame) -> tuple[M.Trained, DataFrame]:
    split = M.counted(FE.split_runs(runs), "is_test")
    return M.train_cycle_time(split, split), split


def _risk(runs: DataFrame) -> tuple[M.Trained, DataFrame]:
    # an exact split goes over the runs several times; on disk they take no memory from its sorts
    kept = runs.select(*FE.RUN_KEY, "type", "duration_minutes", "ended_in_breakdown").persist(StorageLevel.DISK_ONLY)
    try:
        split = M.counted(FE.stratified_split_runs(kept), "is_test")
        return M.train_breakdown_risk(split, split), split
    finally:
        kept.unpersist()


def data_fingerprint(experiment: str, runs: DataFrame) -> str:
    """Equal for equal runs in any order; a run more, less or changed gives another one."""
    row = F.xxhash64(*FE.RUN_KEY, F.coalesce("type", F.lit("")), F.col("type").isNull(), "duration_minutes", "ended_in_breakdown")
    count, mixed, total = runs.agg(F.count(F.lit(1)), F.bit_xor(row), F.sum(F.shiftright(row, 24))).first()
    return f"{experiment}-{M.N_TREES}-{M.MAX_DEPTH}-{M.SEED}-{count}-{mixed}-{total}"


def saved_model(runs: DataFrame, experiment: str, train: Callable[[DataFrame], tuple[M.Trained, DataFrame]]) -> PipelineModel:
    """The saved model of these runs; it is trained and saved only if there is none yet."""
    spark, found = runs.sparkSession, None
    registry = f"{shared_dir(spark)}/millwright/models/registry"
    name = data_fingerprint(experiment, runs)
    if path_exists(spark, registry):
        found = spark.read.schema(REGISTRY).parquet(registry).filter(F.col("fingerprint") == name).orderBy("path").first()
    if found is None:
        path = f"{run_dir(spark, 'models')}/{experiment}"
        M.save(train(runs)[0].model, path)
        # entered once it is complete, so no job loads half a model
        spark.createDataFrame([(name, path)], REGISTRY).write.mode("append").parquet(registry)
        return M.load(path)
    return M.load(found.path)


def metrics_table(spark: SparkSession) -> str:
    return f"{shared_dir(spark)}/millwright/metrics/training_runs"


def append_report(spark: SparkSession, rows: list[tuple]) -> str:
    """Appends training records to the metrics table; returns their run id."""
    run_id = uuid.uuid4().hex
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    df = spark.createDataFrame([(run_id, now, *r) for r in rows], REPORT_SCHEMA)
    df.write.mode("append").parquet(metrics_table(spark))
    return run_id


def _report_row(trained: M.Trained, breakdowns: int, metric: str, value) -> tuple:
    return (trained.experiment, M.N_TREES, M.MAX_DEPTH, trained.training_rows, breakdowns, metric, value)


def _breakdowns(runs: DataFrame) -> int:
    return M.number(runs.filter(F.col("ended_in_breakdown") == 1))


@job
def train_cycle_time_model(spark: SparkSession, base: str) -> DataFrame:
    """Trains, evaluates and saves the cycle-time model; its prediction per type level."""
    runs = runs_of(Tables(spark, base))
    trained, split = _cycle(runs)
    M.save(trained.model, f"{run_dir(spark, 'models')}/cycle_time")
    err = M.mae(trained.model, split).first()
    append_report(spark, [_report_row(trained, _breakdowns(split), "mae", err["mae"])])
    scored = M.predict_minutes(trained.model, M.per_level(spark, trained.model))
    return scored.select("type", "predicted_minutes")


@job
def train_breakdown_risk_model(spark: SparkSession, base: str) -> DataFrame:
    """Trains, evaluates and saves the breakdown-risk model; its probability per type level."""
    runs = runs_of(Tables(spark, base))
    trained, split = _risk(runs)
    M.save(trained.model, f"{run_dir(spark, 'models')}/breakdown_risk")
    a = M.auc(spark, trained.model, split).first()
    append_report(spark, [_report_row(trained, _breakdowns(split), "auc", a["auc"])])
    scored = M.predict_risk(trained.model, M.per_level(spark, trained.model))
    return scored.select("type", "breakdown_probability")


@job
def evaluate_cycle_time_mae(spark: SparkSession, base: str) -> DataFrame:
    """Held-out mean absolute error of the cycle-time model."""
    runs = runs_of(Tables(spark, base))
    trained, split = _cycle(runs)
    return M.mae(trained.model, split).select(F.col("test_rows").cast("long"), "mae")


@job
def evaluate_breakdown_auc(spark: SparkSession, base: str) -> DataFrame:
    """Held-out ROC AUC of the breakdown-risk model."""
    runs = runs_of(Tables(spark, base))
    trained, split = _risk(runs)
    return M.auc(spark, trained.model, split)


@job
def predict_cycle_time(spark: SparkSession, base: str) -> DataFrame:
    """Predicted run minutes of every current machine from the saved cycle-time model."""
    t = Tables(spark, base)
    model = saved_model(runs_of(t), "cycle_time", _cycle)
    scored = M.predict_minutes(model, state.current_machines(t.machine_status_log))
    return scored.select("plant_id", "machine_id", "type", "predicted_minutes")


@job
def predict_breakdown_risk(spark: SparkSession, base: str) -> DataFrame:
    """Probability that each current machine's next run ends in a breakdown."""
    t = Tables(spark, base)
    model = saved_model(runs_of(t), "breakdown_risk", _risk)
    scored = M.predict_risk(model, state.current_machines(t.machine_status_log))
    return scored.select("plant_id", "machine_id", "type", "breakdown_probability")


@job
def forecast_run_ends(spark: SparkSession, base: str) -> DataFrame:
    """When each machine that runs now, new messages included, is expected to be free.

    The model is the saved one of the stored history; the messages teach it nothing.
    """
    t = Tables(spark, base)
    model = saved_model(runs_of(t), "cycle_time", _cycle)
    arrived = messages.good_rows(messages.checked(t.topic_messages, schemas.MACHINE_TOPIC), schemas.MACHINE_TOPIC)
    merged = state.merge_machine_state(state.machine_state_from_history(t.machine_status_log), arrived)
    running = state.machine_state_view(merged).filter(F.col("status") == "running")
    ends = F.unix_micros("last_event_time") + F.round(F.col("predicted_minutes") * 60_000_000).cast("long")
    return M.predict_minutes(model, running).select(
        "plant_id",
        "machine_id",
        "type",
        F.col("last_event_time").alias("running_since"),
        "predicted_minutes",
        F.timestamp_micros(ends).alias("expected_end"),
    )


@job
def model_save_load_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Predictions of the trained and of the saved-then-loaded cycle-time model, per machine."""
    t = Tables(spark, base)
    trained, _ = _cycle(runs_of(t))
    path = f"{run_dir(spark, 'models')}/cycle_time"
    M.save(trained.model, path)
    loaded = M.load(path)
    if M.levels_of(loaded) != M.levels_of(trained.model):
        raise AssertionError("loaded feature levels differ from the saved ones")
    machines = state.current_machines(t.machine_status_log).select("plant_id", "machine_id", "type")
    before = M.predict_minutes(trained.model, machines).select(
        "plant_id", "machine_id", F.col("predicted_minutes").alias("before")
    )
    after = M.predict_minutes(loaded, machines).select(
        "plant_id", "machine_id", F.col("predicted_minutes").alias("after")
    )
    return before.join(after, ["plant_id", "machine_id"])


@job
def training_report(spark: SparkSession, base: str) -> DataFrame:
    """Trains both models and appends one record per model to the metrics table."""
    runs = runs_of(Tables(spark, base))
    cycle, cycle_split = _cycle(runs)
    breakdowns = _breakdowns(cycle_split)
    risk, risk_split = _risk(runs)
    err = M.mae(cycle.model, cycle_split).first()["mae"]
    a = M.auc(spark, risk.model, risk_split).first()["auc"]
    run_id = append_report(
        spark,
        [_report_row(cycle, breakdowns, "mae", err), _report_row(risk, breakdowns, "auc", a)],
    )
    stored = spark.read.parquet(metrics_table(spark)).filter(F.col("run_id") == run_id)
    return stored.drop("run_id", "recorded_at")


@job
def monitor_cycle_time_model(
    spark: SparkSession, base: str, trained_until: dt.datetime = TRAINED_UNTIL
) -> DataFrame:
    """Error of a saved cycle-time model on the runs that ended after its training, per day and type.

    The model learns from all runs that ended before ``trained_until`` (a time with its zone)
    and is then only loaded. Types that it never saw are predicted as a NULL type is.
    """
    runs = runs_of(Tables(spark, base)).select(
        "*", (F.col("ended_at") < F.lit(trained_until)).alias("before"), utc_day(F.col("ended_at")).alias("ended_on")
    )
    runs = M.counted(runs, "before", "ended_on")
    past = runs.filter("before")
    path = f"{run_dir(spark, 'models')}/cycle_time"
    M.save(M.train_cycle_time(past, past.withColumn("is_test", F.lit(False))).model, path)
    scored = M.predict_minutes(M.load(path), runs.filter("not before"))
    minutes = F.sum(F.col("duration_minutes") * F.col("times")) / F.sum("times")
    return scored.groupBy("ended_on", "type").agg(
        F.sum("times").alias("runs"),
        minutes.alias("mean_minutes"),
        F.first("predicted_minutes").alias("predicted_minutes"),
        M.mean_error(F.col("times")).alias("mae"),
    )
