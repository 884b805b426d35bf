"""Ingest, quarantine, codec, storage and merge jobs against plain Python restatements."""

import datetime as dt
import json
import re

import duckdb
import pandas as pd
import pytest

from millwright.plans import ingestion as I

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$")


def parse_time(text):
    if not isinstance(text, str) or not ISO.match(text):
        return None
    try:
        t = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def parse_date(text):
    if not isinstance(text, str) or not re.match(r"^\d{4}-\d{2}-\d{2}$", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def classify_machine(value):
    try:
        doc = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "undecodable", None
    if not isinstance(doc, dict):
        return "undecodable", None
    for f in ("machine_id", "status"):
        if not isinstance(doc.get(f), str):
            return "missing_field", None
    if doc.get("event_time") is None:
        return "missing_field", None
    t = parse_time(doc.get("event_time"))
    if t is None:
        return "bad_time", None
    return None, (doc["machine_id"], doc["status"], doc.get("type"), doc.get("reason"), t)


@pytest.fixture(scope="module")
def raw(sf001):
    return duckdb.sql(
        f"SELECT msg_id, topic, plant_id, value FROM '{sf001}/topic_messages.parquet'"
    ).fetchall()


def test_machine_ingest_matches_python(spark, sf001, raw):
    want = {}
    for msg_id, topic, plant, value in raw:
        if topic == "machine.status":
            err, row = classify_machine(value)
            if not err:
                want[msg_id] = (plant, *row)
    got = {
        r.seq: (r.plant_id, r.machine_id, r.status, r.type, r.reason, r.event_time)
        for r in I.ingest_machine_status(spark, sf001).collect()
    }
    assert got == want


def test_decode_machine_json_matches_python(spark, sf001, raw):
    got = {r.msg_id: r for r in I.decode_machine_json(spark, sf001).collect()}
    for msg_id, topic, _, value in raw:
        if topic != "machine.status":
            continue
        try:
            doc = json.loads(bytes(value).decode("utf-8"))
        except (UnicodeDecodeError, ValueError):
            doc = None
        r = got[msg_id]
        if not isinstance(doc, dict):
            assert r.corrupt and r.machine_id is None
            continue
        assert not r.corrupt
        for f in ("machine_id", "status", "type", "reason"):
            v = doc.get(f)
            assert r[f] == (v if isinstance(v, str) else None)
        assert r.event_time_text == (doc.get("event_time") if isinstance(doc.get("event_time"), str) else None)


def test_publish_is_idempotent(spark, sf001):
    got = I.publish_schedule_updates(spark, sf001).toPandas()
    want = duckdb.sql(
        f"SELECT plant_id, solved_at, count(DISTINCT order_id) AS n FROM '{sf001}/schedule_log.parquet' GROUP BY ALL"
    ).df()
    assert len(got) == len(want)
    assert got.published.sum() == want.n.sum()
    assert (got.failed == 0).all()


def test_history_round_trip_and_retention(spark, sf001):
    src = duckdb.sql(f"SELECT count(*) FROM '{sf001}/machine_status_log.parquet'").fetchall()[0][0]
    stored = I.write_partitioned_history(spark, sf001)
    assert stored.count() == src
    assert stored.filter("event_date <> to_date(event_time)").count() == 0
    kept = I.apply_retention(spark, sf001).count()
    want = duckdb.sql(
        f"SELECT count(*) FROM '{sf001}/machine_status_log.parquet' "
        "WHERE event_time + INTERVAL 90 DAYS > TIMESTAMPTZ '2026-08-29 00:00:00+00'"
    ).fetchall()[0][0]
    assert kept == want


def test_stored_and_retained_history_match_duckdb(spark, sf001):
    from millwright.sources import history
    from tests.compare import assert_same, duck

    con = duck(sf001)
    assert_same(I.write_partitioned_history(spark, sf001), con, history.WRITTEN_MACHINE_HISTORY_SQL)
    assert_same(I.apply_retention(spark, sf001), con, history.RETAINED_MACHINE_HISTORY_SQL)
