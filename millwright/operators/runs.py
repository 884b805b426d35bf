"""Machine runs: status transitions turned into run lengths and breakdown labels.

A run is a ``running`` row followed directly (by (event_time, seq)) by an ``idle`` or
``down`` row of the same machine. The previous row of each event is found with
``functions.sequence.previous_row``, which keeps even a machine with a huge history
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.sequence import previous_row
from millwright.functions.time import minute_index

MACHINE_KEY = ["plant_id", "machine_id"]


def status_transitions(machine_history: DataFrame) -> DataFrame:
    """Every machine event with the time, status and type of the machine's previous event."""
    d = machine_history.select("plant_id", "machine_id", "seq", "event_time", "status", "type")
    d = previous_row(d, MACHINE_KEY, ["event_time", "seq"], ["event_time", "status", "type"])
    return d.select(
        "plant_id",
        "machine_id",
        "seq",
        "event_time",
        "status",
        "prev_event_time",
        "prev_status",
        "prev_type",
    )


def machine_runs(transitions: DataFrame) -> DataFrame:
    """One row per finished run: its type, start, end, length in minutes and breakdown label.

    The length counts minute boundaries crossed, so 06:00:59 to 06:01:01 is one minute.
    """
    ends = transitions.filter(
        F.col("status").isin("idle", "down") & (F.col("prev_status") == F.lit("running"))
    )
    return ends.select(
        "plant_id",
        "machine_id",
        F.col("prev_type").alias("type"),
        F.col("prev_event_time").alias("started_at"),
        F.col("event_time").alias("ended_at"),
        F.col("seq").alias("end_seq"),
        (minute_index(F.col("event_time")) - minute_index(F.col("prev_event_time")))
        .cast("long")
        .alias("duration_minutes"),
        F.when(F.col("status") == "down", 1).otherwise(0).cast("int").alias("ended_in_breakdown"),
    )


def training_profile(runs: DataFrame, min_runs: int = 10, min_breakdowns: int = 5) -> DataFrame:
    """Run and breakdown counts over all plants, with flags for too little history."""
    agg = runs.agg(
        F.count(F.lit(1)).alias("runs"),
        F.coalesce(F.sum("ended_in_breakdown"), F.lit(0)).cast("long").alias("breakdowns"),
    )
    return agg.select(
        F.col("runs").cast("long"),
        "breakdowns",
        (F.col("runs") < min_runs).alias("too_few_runs"),
        (F.col("breakdowns") < min_breakdowns).alias("too_few_breakdowns"),
    )


def mean_run_minutes_by_type(runs: DataFrame) -> DataFrame:
    """Run count and mean run length per exact type (NULL is its own group)."""
    return runs.groupBy("type").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg(F.col("duration_minutes").cast("double")).alias("mean_minutes"),
    )


def breakdown_rate_by_type(runs: DataFrame) -> DataFrame:
    """Run count, breakdowns and breakdown share per exact type (NULL is its own group)."""
    agg = runs.groupBy("type").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum(F.col("ended_in_breakdown").cast("long")).alias("breakdowns"),
    )
    return agg.withColumn("rate", F.col("breakdowns") / F.col("runs"))


def run_duration_quantiles(runs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of run length per type, from mergeable sketches.

    ``percentile_approx`` keeps a bounded summary per group and merges partial summaries
    across tasks, so memory does not grow with the group; each value is an observed length
    whose rank is within ``runs / accuracy`` of the exact one.
    """
    q = F.percentile_approx("duration_minutes", [0.5, 0.9, 0.99], accuracy)
    agg = runs.groupBy("type").agg(F.count(F.lit(1)).alias("runs"), q.alias("_q"))
    return agg.select(
        "type",
        "runs",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


# The same results stated in DuckDB SQL for the tests, over views named like the tables.
STATUS_TRANSITIONS_SQL = """
SELECT plant_id, machine_id, seq, event_time, status,
       lag(event_time) OVER w AS prev_event_time,
       lag(status) OVER w AS prev_status,
       lag(type) OVER w AS prev_type
FROM machine_status_log
WINDOW w AS (PARTITION BY plant_id, machine_id ORDER BY event_time, seq)
"""

MACHINE_RUNS_SQL = f"""
SELECT plant_id, machine_id, prev_type AS type, prev_event_time AS started_at,
       event_time AS ended_at, seq AS end_seq,
       (floor(epoch(event_time) / 60) - floor(epoch(prev_event_time) / 60))::BIGINT
           AS duration_minutes,
       (CASE WHEN status = 'down' THEN 1 ELSE 0 END)::INTEGER AS ended_in_breakdown
FROM ({STATUS_TRANSITIONS_SQL})
WHERE status IN ('idle', 'down') AND prev_status = 'running'
"""

TRAINING_PROFILE_SQL = f"""
SELECT count(*)::BIGINT AS runs,
       coalesce(sum(ended_in_breakdown), 0)::BIGINT AS breakdowns,
       count(*) < 10 AS too_few_runs,
       coalesce(sum(ended_in_breakdown), 0) < 5 AS too_few_breakdowns
FROM ({MACHINE_RUNS_SQL})
"""

MEAN_RUN_MINUTES_BY_TYPE_SQL = f"""
SELECT type, count(*)::BIGINT AS runs, avg(duration_minutes)::DOUBLE AS mean_minutes
FROM ({MACHINE_RUNS_SQL}) GROUP BY type
"""

BREAKDOWN_RATE_BY_TYPE_SQL = f"""
SELECT type, count(*)::BIGINT AS runs, sum(ended_in_breakdown)::BIGINT AS breakdowns,
       sum(ended_in_breakdown)::DOUBLE / count(*) AS rate
FROM ({MACHINE_RUNS_SQL}) GROUP BY type
"""
