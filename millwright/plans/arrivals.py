"""From raw topic messages to published schedules for the plants that they disrupt."""

from __future__ import annotations

from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.operators import disruptions as D
from millwright.operators import scheduling as S
from millwright.plans import job
from millwright.plans import rescheduling as RS
from millwright.plans.ingestion import HISTORY_OF_TOPIC, ingest_topic
from millwright.plans.training import runs_of
from millwright.session import run_dir
from millwright.sources import sinks
from millwright.sources.tables import PlantTables, Tables

SOLVED_FROM = ("machine_status_log", "order_status_log", "material_log")


def batch_triggers(disruptions: DataFrame) -> DataFrame:
    """One trigger per plant, named by its disruption with the highest ``seq``; others are counted."""
    last = disruptions.groupBy("plant_id").agg(
        F.max_by(F.struct("triggered_by", "trigger_detail"), "seq").alias("last"),
        (F.count(F.lit(1)) - 1).alias("more"),
    )
    more = F.format_string(" (+%d more disruption(s) during cooldown)", "more")
    detail = F.concat("last.trigger_detail", F.when(F.col("more") > 0, more).otherwise(""))
    return last.select("plant_id", "last.triggered_by", detail.alias("trigger_detail"))


def after_log(log: DataFrame, arrived: DataFrame, last_seq: int) -> DataFrame:
    """The log with newly arrived rows, which rank after every row of ``last_seq`` or less."""
    return log.unionByName(arrived.withColumn("seq", F.col("seq") + F.lit(last_seq + 1)))


@job
def topics_to_schedule(spark: SparkSession, base: str) -> DataFrame:
    """Ingests a batch of topic messages and publishes a new schedule for each disrupted plant.

    Under the shared folder it stores the good messages of all five topics as history rows,
    the bad ones in ``quarantine``, the ``schedule`` returned here, its messages, their
    delivery counts in ``published``, and in ``unscheduled`` the disrupted plants that got
    no schedule, each with its status.
    """
    t = Tables(spark, base)
    out = run_dir(spark, "arrivals")
    arrived = {table: ingest_topic(spark, t.topic_messages, topic, out) for topic, table in HISTORY_OF_TOPIC.items()}
    last_seq = max(getattr(t, name).agg(F.max("seq")).first()[0] or 0 for name in SOLVED_FROM)
    logs = SimpleNamespace(**{name: after_log(getattr(t, name), arrived[name], last_seq) for name in SOLVED_FROM})
    triggers = batch_triggers(D.detect_disruptions(arrived["machine_status_log"], arrived["material_log"]))
    triggers.write.parquet(f"{out}/triggers")
    triggers = spark.read.schema(triggers.schema).parquet(f"{out}/triggers")

    plants = PlantTables(logs, triggers.select("plant_id"))
    inputs = RS.solve_inputs(plants, S.TypeMinutes.from_runs(runs_of(logs)))
    solved, status, _ = RS.reschedule(inputs)
    schedule = solved.join(triggers, "plant_id").withColumn("solved_at", F.date_trunc("second", F.current_timestamp()))
    schedule.write.parquet(f"{out}/schedule")
    status.filter(F.col("status") != "optimal").write.parquet(f"{out}/unscheduled")
    inputs.release()

    schedule = spark.read.schema(schedule.schema).parquet(f"{out}/schedule")
    rows = schedule.drop("weight", "objective").withColumn("seq", F.lit(0))
    sinks.publish_to_table(spark, rows, f"{out}/schedule_messages").write.parquet(f"{out}/published")
    return schedule
