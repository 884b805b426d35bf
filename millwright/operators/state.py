"""Current state of machines and orders, derived from full histories.

Nothing here is stored: every result is "the latest value per entity" over the whole
history, ordered by (event_time, seq). A late row therefore counts by its event time,
and copies or replays of a row leave the result unchanged. Each aggregate is a grouped
``max_by``, which Spark combines on the map side before the shuffle, so a hot entity
costs one partial row per input partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = ("event_time", "seq")


def _ord() -> Column:
    return F.struct(*[F.col(c) for c in ORDER])


def _latest_non_null(value: str) -> Column:
    # max_by ignores rows whose ordering is NULL, so NULL values never win.
    return F.max_by(F.col(value), F.when(F.col(value).isNotNull(), _ord()))


def current_machines(machine_history: DataFrame) -> DataFrame:
    """One row per (plant_id, machine_id): latest status and latest non-NULL type."""
    return machine_history.groupBy("plant_id", "machine_id").agg(
        F.max_by("status", _ord()).alias("status"),
        _latest_non_null("type").alias("type"),
    )


def current_machines_with_time(machine_history: DataFrame) -> DataFrame:
    """``current_machines`` plus ``last_event_time`` and ``last_seq`` of the latest row."""
    return machine_history.groupBy("plant_id", "machine_id").agg(
        F.max_by("status", _ord()).alias("status"),
        _latest_non_null("type").alias("type"),
        F.max("event_time").alias("last_event_time"),
        F.max_by("seq", _ord()).alias("last_seq"),
    )


def current_orders(order_history: DataFrame) -> DataFrame:
    """One row per (plant_id, order_id): status and priority of the latest row."""
    return order_history.groupBy("plant_id", "order_id").agg(
        F.max_by("status", _ord()).alias("status"),
        F.max_by("priority", _ord()).alias("priority"),
    )


def latest_due_dates(material_history: DataFrame) -> DataFrame:
    """One row per (plant_id, order_id): the due date of the latest material event."""
    return material_history.groupBy("plant_id", "order_id").agg(
        F.max_by("due_date", _ord()).alias("due_date")
    )


def event_timeline(
    machine_history: DataFrame, order_history: DataFrame, material_history: DataFrame
) -> DataFrame:
    """All machine, work-order and material event times, tagged by source; nothing removed."""
    cols = ["plant_id", "seq", "event_time"]
    return (
        machine_history.select(F.lit("machine").alias("source"), *cols)
        .unionByName(order_history.select(F.lit("order").alias("source"), *cols))
        .unionByName(material_history.select(F.lit("material").alias("source"), *cols))
    )


def reference_now(
    machine_history: DataFrame, order_history: DataFrame, material_history: DataFrame
) -> DataFrame:
    """Each plant's clock: the latest machine, work-order or material event time.

    Each table is reduced per plant before the union, so only one row per plant and
    input partition crosses the shuffle.
    """
    parts = [
        h.groupBy("plant_id").agg(F.max("event_time").alias("now"))
        for h in (machine_history, order_history, material_history)
    ]
    u = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return u.groupBy("plant_id").agg(F.max("now").alias("now"))


OPEN_STATUSES = ("queued", "in_progress")


def open_orders(current: DataFrame) -> DataFrame:
    """Orders whose latest status is exactly queued or in_progress."""
    return current.filter(F.col("status").isin(*OPEN_STATUSES))


def available_machines(current: DataFrame) -> DataFrame:
    """Machines whose latest status is not exactly down; running ones are free from minute 0."""
    return current.filter(F.col("status") != F.lit("down"))


def with_reference_now(orders: DataFrame, now: DataFrame) -> DataFrame:
    """Attaches the plant's clock to every order (one clock row per plant)."""
    return orders.join(now, "plant_id", "inner")


# The same results stated in DuckDB SQL for the tests, over views named like the tables.
CURRENT_MACHINES_SQL = """
SELECT plant_id, machine_id,
       arg_max(status, (event_time, seq)) AS status,
       arg_max(type, (event_time, seq)) FILTER (WHERE type IS NOT NULL) AS type
FROM machine_status_log GROUP BY plant_id, machine_id
"""

CURRENT_ORDERS_SQL = """
SELECT plant_id, order_id,
       arg_max(status, (event_time, seq)) AS status,
       arg_max(priority, (event_time, seq)) AS priority
FROM order_status_log GROUP BY plant_id, order_id
"""

LATEST_DUE_DATES_SQL = """
SELECT plant_id, order_id, arg_max(due_date, (event_time, seq)) AS due_date
FROM material_log GROUP BY plant_id, order_id
"""

REFERENCE_NOW_SQL = """
SELECT plant_id, max(event_time) AS now FROM (
  SELECT plant_id, event_time FROM machine_status_log
  UNION ALL SELECT plant_id, event_time FROM order_status_log
  UNION ALL SELECT plant_id, event_time FROM material_log
) GROUP BY plant_id
"""

EVENT_TIMELINE_SQL = """
SELECT 'machine' AS source, plant_id, seq, event_time FROM machine_status_log
UNION ALL SELECT 'order', plant_id, seq, event_time FROM order_status_log
UNION ALL SELECT 'material', plant_id, seq, event_time FROM material_log
"""

OPEN_ORDERS_SQL = f"""
SELECT * FROM ({CURRENT_ORDERS_SQL}) WHERE status IN ('queued', 'in_progress')
"""

AVAILABLE_MACHINES_SQL = f"""
SELECT * FROM ({CURRENT_MACHINES_SQL}) WHERE status <> 'down'
"""

WITH_REFERENCE_NOW_SQL = f"""
SELECT o.plant_id, o.order_id, n.now
FROM ({OPEN_ORDERS_SQL}) o JOIN ({REFERENCE_NOW_SQL}) n USING (plant_id)
"""


# ---------------------------------------------------------------- stored machine state
#
# A stored state row keeps the ordering key of the event that set its status and of the
# one that set its type: (event_time, source, id), where stored history rows (source 0,
# id = seq) lose to newly arrived messages (source 1, id = msg_id) at equal event time.


def machine_state_from_history(machine_history: DataFrame) -> DataFrame:
    """The stored-state form of ``current_machines``."""
    return _latest_state(_state_rows(machine_history, 0))


def _state_rows(events: DataFrame, source: int) -> DataFrame:
    key = F.struct(F.col("event_time"), F.lit(source).alias("src"), F.col("seq").alias("id"))
    return events.select(
        "plant_id",
        "machine_id",
        "status",
        key.alias("status_key"),
        "type",
        F.when(F.col("type").isNotNull(), key).alias("type_key"),
    )


def merge_machine_state(stored: DataFrame, arrivals: DataFrame) -> DataFrame:
    """The stored state merged with new events (``seq`` = message id): latest wins per field.

    Merging the same arrivals again leaves the state unchanged.
    """
    return _latest_state(stored.unionByName(_state_rows(arrivals, 1)))


def _latest_state(rows: DataFrame) -> DataFrame:
    return rows.groupBy("plant_id", "machine_id").agg(
        F.max_by("status", "status_key").alias("status"),
        F.max("status_key").alias("status_key"),
        F.max_by("type", "type_key").alias("type"),
        F.max("type_key").alias("type_key"),
    )


def save_machine_state(state_rows: DataFrame, path: str) -> None:
    state_rows.repartition("plant_id", "machine_id").write.parquet(path)


def machine_state_view(state_rows: DataFrame) -> DataFrame:
    return state_rows.select(
        "plant_id",
        "machine_id",
        "status",
        "type",
        F.col("status_key.event_time").alias("last_event_time"),
    )
