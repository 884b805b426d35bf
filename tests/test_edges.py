"""Edges of streams, ingest, storage and publishing, on rows made up for the tests."""

import datetime as dt

import pytest

from millwright import schemas
from millwright.operators import models as M
from millwright.operators.scheduling import TypeMinutes
from millwright.schemas import TABLES
from millwright.sources import history, messages
from millwright.sources.tables import PlantTables, Tables


@pytest.mark.parametrize("text, good", [
    ('{"machine_id":"M-1"}', True), (' {"machine_id":"M-1"} ', True), ('{"machine_id":"M-1"} xyz', False),
    ('{"machine_id":"M-1"}{"a":1}', False), ('{"machine_id":"M-1"},{"a":1}', False), ("{}] [{}", False), ("[1]", False), ("", False),
])
def test_a_value_is_one_json_object_and_nothing_more(spark, text, good):
    row = [(1, schemas.MACHINE_TOPIC, 1, bytearray(text.encode()))]
    frame = spark.createDataFrame(row, "msg_id long, topic string, plant_id long, value binary")
    assert messages.decode_machine_json(frame).first().corrupt == (not good)


def test_an_empty_history_reads_as_no_rows(spark, tmp_path):
    path = str(tmp_path / "material_log")
    history.append_history(spark.createDataFrame([], TABLES["material_log"]), path, "material_log")
    assert history.read_history(spark, path, "material_log").count() == 0


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/New_York"])
def test_retention_counts_in_utc_wherever_the_job_runs(spark, monkeypatch, zone):
    import time

    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        rows = spark.sql("select timestamp_seconds(1780272000 + 60 * n) event_time, n from values (-1), (0), (1) t(n)")
        kept = history.retained(rows, "machine_status_log", dt.datetime(2026, 8, 30), 90)
        assert [r.n for r in kept.collect()] == [1]
    finally:
        monkeypatch.undo()
        time.tzset()


def test_missing_and_unseen_types_encode_as_all_zeros(spark):
    runs = spark.createDataFrame([("CNC",), ("Press",), (None,)], "type string")
    frame = spark.createDataFrame([("Press",), (None,), ("new",)], "type string")
    found = M._encoder(runs).transform(frame).collect()
    assert [r.features.toArray().tolist() for r in found] == [[0, 1], [0, 0], [0, 0]]


def test_histories_of_some_plants_are_not_shuffled(spark, sf001):
    plants = spark.createDataFrame([(1,), (2,)], "plant_id long")
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        rows = PlantTables(Tables(spark, sf001), plants).machine_status_log
        assert "hashpartitioning" not in rows._jdf.queryExecution().executedPlan().toString()
        assert {r.plant_id for r in rows.select("plant_id").distinct().collect()} <= {1, 2}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
