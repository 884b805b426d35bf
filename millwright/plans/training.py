"""Jobs for machine runs, their profile and per-type statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwright.operators import runs as R
from millwright.plans import job
from millwright.sources.tables import Tables


def runs_of(t: Tables) -> DataFrame:
    return R.machine_runs(R.status_transitions(t.machine_status_log))


@job
def status_transitions(spark: SparkSession, base: str) -> DataFrame:
    """Every machine event with its machine's previous event."""
    return R.status_transitions(Tables(spark, base).machine_status_log)


@job
def machine_runs(spark: SparkSession, base: str) -> DataFrame:
    """One row per finished machine run."""
    return runs_of(Tables(spark, base))


@job
def training_profile(spark: SparkSession, base: str) -> DataFrame:
    """Run and breakdown counts with warning flags."""
    return R.training_profile(runs_of(Tables(spark, base)))


@job
def mean_run_minutes_by_type(spark: SparkSession, base: str) -> DataFrame:
    """Mean run length per machine type."""
    return R.mean_run_minutes_by_type(runs_of(Tables(spark, base)))


@job
def breakdown_rate_by_type(spark: SparkSession, base: str) -> DataFrame:
    """Breakdown share per machine type."""
    return R.breakdown_rate_by_type(runs_of(Tables(spark, base)))


@job
def run_duration_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate run length quantiles per machine type."""
    return R.run_duration_quantiles(runs_of(Tables(spark, base)))
