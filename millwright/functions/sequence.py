"""Per-entity sequence operations that stay balanced when one entity is huge.

A plain ``Window.partitionBy(entity)`` sends every row of an entity to one task. These
helpers split each entity's rows into time buckets, do the ordered work inside each
(entity, bucket) window, and stitch the buckets together through a per-bucket summary,
which has one row per bucket and so stays small whatever the entity's size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86400


def _bucket(time_col: str, bucket_seconds: int) -> Column:
    return F.floor(F.unix_seconds(F.col(time_col)) / F.lit(bucket_seconds))


def previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    *,
    time_col: str = "event_time",
    prefix: str = "prev_",
    bucket_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Adds ``prefix + c`` for each carried column: its value on the preceding row of the key.

    Rows are ordered by ``order`` (whose first column is ``time_col``); the first row of a
    key gets NULLs. Equal rows are interchangeable, so their relative order does not matter.
    """
    keys, order, carry = list(keys), list(order), list(carry)
    d = df.withColumn("_bucket", _bucket(time_col, bucket_seconds))
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    last = d.groupBy(*keys, "_bucket").agg(F.max_by(F.struct(*carry), F.struct(*order)).alias("_last"))
    last = last.select(*keys, "_bucket", F.lag("_last").over(wb).alias("_carry"))
    d = d.withColumn("_first", F.lag(F.lit(1)).over(w).isNull())
    for c in carry:
        d = d.withColumn(prefix + c, F.lag(c).over(w))
    d = d.join(last, [*keys, "_bucket"], "left")
    for c in carry:
        d = d.withColumn(
            prefix + c, F.when(F.col("_first"), F.col("_carry")[c]).otherwise(F.col(prefix + c))
        )
    return d.drop("_bucket", "_first", "_carry")


def last_marked(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
    *,
    time_col: str = "event_time",
    bucket_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Adds ``out``: the ``value`` of the latest row at or before each row whose value is set.

    This is a forward fill in ``order`` within each key, computed bucket by bucket.
    """
    keys, order = list(keys), list(order)
    d = df.withColumn("_bucket", _bucket(time_col, bucket_seconds))
    w = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    whole = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    d = d.withColumn(out, F.last(value, ignorenulls=True).over(w))
    d = d.withColumn("_bl", F.last(value, ignorenulls=True).over(whole))
    d = d.withColumn("_first", F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(*order)) == 1)
    wb = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = d.filter(F.col("_first")).select(
        *keys, "_bucket", F.last("_bl", ignorenulls=True).over(wb).alias("_carry")
    )
    d = d.join(per_bucket, [*keys, "_bucket"], "left")
    return d.withColumn(out, F.coalesce(F.col(out), F.col("_carry"))).drop(
        "_bucket", "_carry", "_bl", "_first"
    )
