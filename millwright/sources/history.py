"""Append-only history tables: Parquet partitioned by UTC day, sorted by entity and time.

Rows are range-partitioned on (day, plant, entity) before writing, so each task writes a
contiguous slice of one day and no day has to fit in one task. Within files rows are
sorted by plant, entity and time, which keeps Parquet min/max statistics tight for
entity lookups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millwright.functions.time import utc_day
from millwright.schemas import TABLES
from millwright.session import hadoop_path, path_exists

# Entity column and time column of each history table.
LAYOUT = {
    "machine_status_log": ("machine_id", "event_time"),
    "order_status_log": ("order_id", "event_time"),
    "material_log": ("order_id", "event_time"),
    "operator_log": ("operator_id", "event_time"),
    "schedule_log": ("order_id", "solved_at"),
}
DAY = "event_date"
# Tables this process created; only their day partitions may be removed.
_CREATED: set[str] = set()
RETENTION_DAYS = 90
MAX_RECORDS_PER_FILE = 5_000_000


def with_day(rows: DataFrame, table: str) -> DataFrame:
    _, time_col = LAYOUT[table]
    return rows.withColumn(DAY, utc_day(F.col(time_col)))


def append_history(rows: DataFrame, path: str, table: str) -> None:
    """Appends rows to the table at ``path``; existing days are never overwritten."""
    entity, time_col = LAYOUT[table]
    new = not path_exists(rows.sparkSession, path)
    d = with_day(rows, table)
    (
        d.repartitionByRange(DAY, "plant_id", entity)
        .sortWithinPartitions(DAY, "plant_id", entity, time_col)
        .write.mode("append")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(DAY)
        .parquet(path)
    )
    if new:
        _CREATED.add(path)


def read_history(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A stored history table, with its ``event_date`` partition column; it may be empty."""
    return spark.read.schema(T.StructType([*TABLES[table].fields, T.StructField(DAY, T.DateType())])).parquet(path)


def compacted(history: DataFrame, table: str) -> DataFrame:
    """Each event once, as its stored row with the lowest ``seq``.

    Rows that differ only in ``ingested_at`` and ``seq`` are one event; NULL equals NULL.
    """
    names = TABLES[table].names
    event = [c for c in names if c not in ("ingested_at", "seq")]
    first = history.groupBy(*event).agg(F.min(F.struct("seq", "ingested_at")).alias("_first"))
    return first.select(*event, "_first.*").select(*names)


def compaction_report(history: DataFrame, kept: DataFrame, table: str) -> DataFrame:
    """Rows stored on each UTC day, split into events kept, replays and rows stored twice."""
    stored = with_day(history, table).groupBy(DAY, "seq").agg(F.count("*").alias("rows"))
    stored = stored.groupBy(DAY).agg(F.sum("rows").alias("stored_rows"), F.count("*").alias("_distinct"))
    return stored.join(kept.groupBy(DAY).agg(F.count("*").alias("events")), DAY).select(
        F.lit(table).alias("table_name"),
        DAY,
        "stored_rows",
        (F.col("stored_rows") - F.col("_distinct")).alias("copies"),
        (F.col("_distinct") - F.col("events")).alias("replays"),
        "events",
    )


def retention_cutoff(as_of: dt.datetime, days: int = RETENTION_DAYS) -> dt.datetime:
    """``as_of`` less the retention, in UTC; an ``as_of`` without a time zone is UTC."""
    as_of = as_of.replace(tzinfo=dt.timezone.utc) if as_of.tzinfo is None else as_of.astimezone(dt.timezone.utc)
    return as_of - dt.timedelta(days=days)


def retained(history: DataFrame, table: str, as_of: dt.datetime, days: int = RETENTION_DAYS) -> DataFrame:
    """Rows with time + ``days`` > ``as_of``; on a stored table whole older days are pruned."""
    _, time_col = LAYOUT[table]
    cutoff = retention_cutoff(as_of, days)
    keep = F.col(time_col) > F.lit(cutoff)
    if DAY in history.columns:
        keep = (F.col(DAY) >= F.lit(cutoff.date())) & keep
    return history.filter(keep)


def expired_days(spark: SparkSession, path: str, as_of: dt.datetime, days: int = RETENTION_DAYS):
    """Day partitions of a stored table whose every row is past retention."""
    # day D holds times in [D, D + 1 day); all are expired when D + 1 day <= cutoff
    bound = (retention_cutoff(as_of, days) - dt.timedelta(days=1)).date()
    stored = spark.read.schema(f"{DAY} date").parquet(path).distinct()
    return [r[DAY] for r in stored.filter(F.col(DAY) <= F.lit(bound)).collect()]


def drop_days(spark: SparkSession, path: str, days_to_drop) -> None:
    """Removes whole day partitions from a table this process created itself.

    Any other table is refused: retention of tables owned elsewhere is a read-time filter
    (``retained``) or a rewrite into a new table, never a deletion.
    """
    if path not in _CREATED:
        raise PermissionError(f"{path} was not created by this process; not removing its days")
    for day in days_to_drop:
        p, fs = hadoop_path(spark, f"{path}/{DAY}={day.isoformat()}")
        fs.delete(p, True)


# The stored machine history and its retention at the default as_of, in DuckDB SQL for the tests.
WRITTEN_MACHINE_HISTORY_SQL = """
SELECT plant_id, machine_id, status, type, reason, expected_repair_min, event_time,
       ingested_at, seq, timezone('UTC', event_time)::DATE AS event_date
FROM machine_status_log
"""

RETAINED_MACHINE_HISTORY_SQL = """
SELECT plant_id, machine_id, status, type, reason, expected_repair_min, event_time,
       ingested_at, seq
FROM machine_status_log
WHERE event_time + INTERVAL 90 DAY > TIMESTAMPTZ '2026-08-29 00:00:00+00'
"""

COMPACTION_REPORT_SQL = " UNION ALL ".join(
    f"""
SELECT '{table}', timezone('UTC', {time})::DATE AS day, count(*), count(*) - count(DISTINCT seq),
       count(DISTINCT seq) - count(DISTINCT event), count(DISTINCT event)
FROM (SELECT seq, {time}, row({", ".join(c for c in TABLES[table].names if c not in ("ingested_at", "seq"))}) AS event
      FROM {table})
GROUP BY day
"""
    for table, (_, time) in LAYOUT.items()
)
