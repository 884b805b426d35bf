"""Jobs: each reads a folder of history tables and returns one result DataFrame.

Every job has the signature ``job(spark, base)`` where ``base`` is the folder holding
``machine_status_log.parquet`` and the other tables. Jobs run with a UTC session clock,
as the history tables store UTC times and partition by UTC day.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from millwright.sources.tables import Tables


def use_utc(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def job(fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Marks a ``(spark, base, **params)`` job: sets the UTC session clock first."""

    @functools.wraps(fn)
    def run(spark: SparkSession, base: str, **params) -> DataFrame:
        use_utc(spark)
        return fn(spark, base, **params)

    return run


__all__ = ["job", "use_utc", "Tables"]
