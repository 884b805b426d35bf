"""Fixed lookup values used when building a schedule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Changeover minutes per machine type, matched exactly; any other type or NULL gets the default.
CHANGEOVER_MINUTES = {"CNC": 15, "Press": 20, "Assembly": 10, "Paint": 25, "Weld": 15}
DEFAULT_CHANGEOVER_MINUTES = 15

# Tardiness weight and selection rank: exactly 'rush' is urgent, every other priority is not.
RUSH_PRIORITY = "rush"
RUSH_WEIGHT, NORMAL_WEIGHT = 3, 1
RUSH_RANK, NORMAL_RANK = 0, 1


def changeover_minutes(machine_type: Column) -> Column:
    table = F.create_map(*[x for k, v in CHANGEOVER_MINUTES.items() for x in (F.lit(k), F.lit(v))])
    hit = F.when(machine_type.isNotNull(), F.try_element_at(table, machine_type))
    return F.coalesce(hit, F.lit(DEFAULT_CHANGEOVER_MINUTES)).cast("int")


def is_rush(priority: Column) -> Column:
    return F.coalesce(priority == F.lit(RUSH_PRIORITY), F.lit(False))


def priority_rank(priority: Column) -> Column:
    return F.when(is_rush(priority), RUSH_RANK).otherwise(NORMAL_RANK).cast("int")


def priority_weight(priority: Column) -> Column:
    return F.when(is_rush(priority), RUSH_WEIGHT).otherwise(NORMAL_WEIGHT).cast("int")
