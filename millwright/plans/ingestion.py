"""Jobs that decode and ingest topic messages and store, retain and merge histories."""

from __future__ import annotations

import datetime as dt
import functools
import logging

from pyspark.sql import DataFrame, SparkSession

from millwright import schemas
from millwright.operators import delivery, state
from millwright.plans import job
from millwright.session import run_dir
from millwright.sources import history, messages, sinks
from millwright.sources.tables import Tables

log = logging.getLogger(__name__)

HISTORY_OF_TOPIC = {
    schemas.MACHINE_TOPIC: "machine_status_log",
    schemas.WORKORDER_TOPIC: "order_status_log",
    schemas.MATERIAL_TOPIC: "material_log",
    schemas.OPERATOR_TOPIC: "operator_log",
    schemas.SCHEDULE_TOPIC: "schedule_log",
}
DEFAULT_AS_OF = dt.datetime(2026, 8, 29)


@job
def decode_machine_json(spark: SparkSession, base: str) -> DataFrame:
    """Typed fields of every machine.status message, unvalidated."""
    return messages.decode_machine_json(Tables(spark, base).topic_messages)


@job
def decode_avro_messages(spark: SparkSession, base: str) -> DataFrame:
    """Schema id and fields of every message of the four Avro topics."""
    return messages.decode_avro_messages(Tables(spark, base).topic_messages)


def ingest_topic(spark: SparkSession, msgs: DataFrame, topic: str, out: str) -> DataFrame:
    """Appends a topic's good messages to its history under ``out`` and the bad ones to the
    quarantine table there; returns the stored history rows."""
    checked = messages.checked(msgs, topic).cache()
    table = HISTORY_OF_TOPIC[topic]
    rows = messages.good_rows(checked, topic)
    history.append_history(rows, f"{out}/{table}", table)
    messages.quarantined(checked).write.mode("append").parquet(f"{out}/quarantine")
    checked.unpersist()
    return history.read_history(spark, f"{out}/{table}", table).drop(history.DAY)


def _ingest_job(topic: str):
    def run(spark: SparkSession, base: str) -> DataFrame:
        out = run_dir(spark, "ingest")
        return ingest_topic(spark, Tables(spark, base).topic_messages, topic, out)

    return run


@job
def ingest_machine_status(spark: SparkSession, base: str) -> DataFrame:
    """Good machine.status messages appended to the machine history."""
    return _ingest_job(schemas.MACHINE_TOPIC)(spark, base)


@job
def ingest_workorder_status(spark: SparkSession, base: str) -> DataFrame:
    """Good work-order messages appended to the work-order history."""
    return _ingest_job(schemas.WORKORDER_TOPIC)(spark, base)


@job
def ingest_material_events(spark: SparkSession, base: str) -> DataFrame:
    """Good material messages appended to the material history."""
    return _ingest_job(schemas.MATERIAL_TOPIC)(spark, base)


@job
def ingest_operator_availability(spark: SparkSession, base: str) -> DataFrame:
    """Good operator messages appended to the operator history."""
    return _ingest_job(schemas.OPERATOR_TOPIC)(spark, base)


@job
def ingest_schedule_updates(spark: SparkSession, base: str) -> DataFrame:
    """Good schedule messages appended to the schedule history."""
    return _ingest_job(schemas.SCHEDULE_TOPIC)(spark, base)


@job
def quarantine_bad_messages(spark: SparkSession, base: str) -> DataFrame:
    """Every message of the five topics that cannot be ingested, with its first failed check.

    The quarantine table, raw values included, is written under the shared folder.
    """
    out = run_dir(spark, "quarantine")
    bad = messages.quarantine_all(Tables(spark, base).topic_messages)
    bad.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine").select("msg_id", "topic", "plant_id", "error")


@job
def audit_topic_delivery(spark: SparkSession, base: str) -> DataFrame:
    """Whether every message of every topic arrived, once; missing offsets are stored as ranges."""
    rows, out = Tables(spark, base).topic_messages, run_dir(spark, "delivery")
    delivery.missing_ranges(rows).write.parquet(f"{out}/missing_offsets")
    log.info("missing offsets per topic and partition: %s", f"{out}/missing_offsets")
    return delivery.delivery_report(rows, messages.quarantine_all(rows))


@job
def write_partitioned_history(spark: SparkSession, base: str) -> DataFrame:
    """The machine history appended to an empty day-partitioned table, then read back."""
    out = run_dir(spark, "history")
    path = f"{out}/machine_status_log"
    history.append_history(Tables(spark, base).machine_status_log, path, "machine_status_log")
    return history.read_history(spark, path, "machine_status_log")


@job
def apply_retention(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """All five histories stored by day, without the days and rows past their retention.

    Days that expired as a whole are removed from the stored tables; of the day that the
    limit falls into, the older rows are left out on reading. Returns the machine history.
    """
    t = Tables(spark, base)
    out = run_dir(spark, "retention")
    for table in history.LAYOUT:
        path = f"{out}/{table}"
        history.append_history(getattr(t, table), path, table)
        history.drop_days(spark, path, history.expired_days(spark, path, as_of))
    machines = history.read_history(spark, f"{out}/machine_status_log", "machine_status_log")
    return history.retained(machines, "machine_status_log", as_of).drop(history.DAY)


@job
def compact_histories(spark: SparkSession, base: str) -> DataFrame:
    """All five histories stored anew by day with every event once; what each day held."""
    t = Tables(spark, base)
    out = run_dir(spark, "compacted")
    reports = []
    for table in history.LAYOUT:
        rows, path = getattr(t, table), f"{out}/{table}"
        history.append_history(history.compacted(rows, table), path, table)
        reports.append(history.compaction_report(rows, history.read_history(spark, path, table), table))
    return functools.reduce(DataFrame.unionByName, reports)


@job
def encode_schedule_messages(spark: SparkSession, base: str) -> DataFrame:
    """Every schedule row as a keyed, framed Avro message."""
    return sinks.encode_schedule_messages(Tables(spark, base).schedule_log)


@job
def publish_schedule_updates(spark: SparkSession, base: str) -> DataFrame:
    """Every schedule batch published once per order to a message table, with counts."""
    sink = f"{run_dir(spark, 'publish')}/schedule_messages"
    return sinks.publish_to_table(spark, Tables(spark, base).schedule_log, sink)


@job
def upsert_current_machine_state(spark: SparkSession, base: str) -> DataFrame:
    """Current machine state from the history, merged with the good machine messages.

    The state table is stored under the shared folder.
    """
    t = Tables(spark, base)
    store = f"{run_dir(spark, 'machine-state')}"
    state.save_machine_state(state.machine_state_from_history(t.machine_status_log), f"{store}/v0")
    arrivals = messages.good_rows(
        messages.checked(t.topic_messages, schemas.MACHINE_TOPIC), schemas.MACHINE_TOPIC
    )
    merged = state.merge_machine_state(spark.read.parquet(f"{store}/v0"), arrivals)
    state.save_machine_state(merged, f"{store}/v1")
    return state.machine_state_view(spark.read.parquet(f"{store}/v1"))
