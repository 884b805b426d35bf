"""Jobs that find disruptions and debounce them into reschedule triggers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwright.operators import disruptions as D
from millwright.plans import job
from millwright.sources.tables import Tables


@job
def detect_disruptions(spark: SparkSession, base: str) -> DataFrame:
    """Machine breakdowns and rush escalations from the histories."""
    t = Tables(spark, base)
    return D.detect_disruptions(t.machine_status_log, t.material_log)


@job
def debounce_disruptions(
    spark: SparkSession, base: str, cooldown_seconds: int = D.DEFAULT_COOLDOWN_SECONDS
) -> DataFrame:
    """Each plant's disruptions merged into triggers by the two-edged cooldown."""
    t = Tables(spark, base)
    return D.debounce(D.detect_disruptions(t.machine_status_log, t.material_log), cooldown_seconds)
