"""Display labels for dashboard tables, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shown for a machine whose type was never reported.
UNKNOWN_TYPE = "unknown type"


def status_label(status: Column) -> Column:
    """A status for display: underscores become spaces (``in_progress`` -> ``in progress``)."""
    return F.regexp_replace(status, "_", " ")


def machine_label(machine_id: Column) -> Column:
    """A machine id without its ``M-`` prefix."""
    return F.regexp_replace(machine_id, "^M-", "")


def type_label(machine_type: Column) -> Column:
    return F.coalesce(machine_type, F.lit(UNKNOWN_TYPE))
