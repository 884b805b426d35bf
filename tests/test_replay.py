"""Past triggers solved again, feeds that start with today's data, and schedules from messages."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F
from millwright.operators import scheduling as S
from millwright.plans import arrivals, modeling
from millwright.plans.training import runs_of
from millwright.sources.tables import Tables

LOGS = ("machine_status_log", "order_status_log", "material_log")


def test_messages_become_schedules_of_disrupted_plants(spark, sf001):
    found = arrivals.topics_to_schedule(spark, sf001)
    rows = found.groupBy("plant_id").agg(F.count("*").alias("n"), F.count_distinct("order_id").alias("orders")).collect()
    assert rows and all(r.n == r.orders <= S.DEFAULT_CAP for r in rows)
    cost = found.groupBy("plant_id").agg(F.sum(F.col("weight") * F.col("tardy_minutes")).alias("cost"), F.max("objective").alias("best"))
    assert cost.filter("cost != best").isEmpty()


def test_trigger_of_a_batch_is_its_last_disruption(spark):
    rows = [(1, 5, "machine_breakdown", "M-1"), (1, 9, "rush_order", "O-1"), (1, 9, "rush_order", "O-1"), (2, 7, "rush_order", "O-2")]
    made = spark.createDataFrame(rows, "plant_id long, seq long, triggered_by string, trigger_detail string")
    found = {r.plant_id: r.trigger_detail for r in arrivals.batch_triggers(made).collect()}
    assert found == {1: "O-1 (+2 more disruption(s) during cooldown)", 2: "O-2"}


def test_monitored_model_scores_later_runs(spark, sf001):
    until = dt.datetime(2026, 7, 15, tzinfo=dt.timezone.utc)
    runs = runs_of(Tables(spark, sf001)).filter(F.col("ended_at") >= F.lit(until))
    found = modeling.monitor_cycle_time_model(spark, sf001, trained_until=until)
    assert found.agg(F.sum("runs")).first()[0] == runs.count()
    assert found.filter("predicted_minutes is null or mae < 0 or ended_on < '2026-07-15'").isEmpty()
