"""Model inputs from machine runs: one-hot machine type and seeded train/test splits.

The feature levels are the distinct non-NULL machine types, sorted by code point. A type
outside the levels, or NULL, encodes as all zeros, so inference never adds a level.
Splits depend only on the seed and each run's key (plant_id, machine_id, end_seq), never
on partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RUN_KEY = ["plant_id", "machine_id", "end_seq"]
SEED = 42
TEST_SHARE = 0.2
HASH_RESOLUTION = 1_000_000
# the top bits of the 64-bit run hash: buckets used to find exact per-class test counts
BUCKET_SHIFT = 44


def feature_levels(runs: DataFrame) -> list[str]:
    """Distinct non-NULL types of the runs in code point order.

    Every encoded row has one value for each of them, so they fit wherever a row does.
    """
    return sorted(r["type"] for r in runs.filter(F.col("type").isNotNull()).select("type").distinct().collect())


def one_hot(type_col: Column, levels: list[str]) -> Column:
    """An array with 1 where the level equals the type exactly, else 0."""
    known = F.lit(levels) if levels else F.array().cast("array<string>")
    return F.transform(known, lambda level: F.coalesce((level == type_col).cast("int"), F.lit(0)))


def training_features(runs: DataFrame, levels: list[str]) -> DataFrame:
    """Every run with its one-hot type, the level list and both labels."""
    return runs.select(
        *RUN_KEY,
        one_hot(F.col("type"), levels).alias("features"),
        F.array(*[F.lit(lv) for lv in levels]).cast("array<string>").alias("levels"),
        "duration_minutes",
        "ended_in_breakdown",
    )


def encode_for_inference(machines: DataFrame, levels: list[str]) -> DataFrame:
    """Each current machine's type in the training layout; NULL or unseen gives all zeros."""
    return machines.select(
        "plant_id", "machine_id", "type", one_hot(F.col("type"), levels).alias("features")
    )


def run_hash(seed: int = SEED) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in RUN_KEY])


def split_runs(runs: DataFrame, seed: int = SEED, test_share: float = TEST_SHARE) -> DataFrame:
    """Adds ``is_test``: a hash of seed and run key below the test share."""
    u = F.pmod(run_hash(seed), F.lit(HASH_RESOLUTION))
    return runs.withColumn("is_test", u < F.lit(int(round(test_share * HASH_RESOLUTION))))


def stratified_split_runs(
    runs: DataFrame, label: str = "ended_in_breakdown", seed: int = SEED, test_share: float = TEST_SHARE
) -> DataFrame:
    """Adds ``is_test`` with round(share * n) test runs in each label class of n runs.

    Each class's quota is spread over the machine types in proportion to their runs
    (largest remainders get the leftover runs), so the training part keeps every type's
    breakdown rate as well as the overall class balance. Within each (class, type) cell the
    runs with the smallest hashes are the test set; to find them without ranking a cell in
    one task, runs are counted per hash bucket and only the bucket where the cumulative
    count reaches the quota is ranked row by row. With one class only, the plain split
    applies.
    """
    classes = runs.select(label).distinct().limit(2).count()
    if classes < 2:
        return split_runs(runs, seed, test_share)
    share = int(round(test_share * HASH_RESOLUTION))
    cell = [label, "_tk"]
    d = (
        runs.withColumn("_tk", F.struct(F.col("type").isNull().alias("n"), F.coalesce("type", F.lit("")).alias("v")))
        .withColumn("_h", run_hash(seed))
        .withColumn("_b", F.shiftright(F.col("_h"), BUCKET_SHIFT))
    )
    quotas = _cell_quotas(d.groupBy(*cell).agg(F.count(F.lit(1)).alias("_cn")), label, share)
    counts = d.groupBy(*cell, "_b").agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.partitionBy(*cell).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(
        *cell, "_b", "_n", F.coalesce(F.sum("_n").over(upto), F.lit(0)).alias("_before")
    ).join(quotas, cell)
    d = d.join(counts, [*cell, "_b"])
    in_bucket = Window.partitionBy(*cell, "_b").orderBy("_h", *RUN_KEY)
    rank = F.col("_before") + F.row_number().over(in_bucket)
    d = d.withColumn(
        "is_test",
        F.when(F.col("_before") + F.col("_n") <= F.col("_quota"), True)
        .when(F.col("_before") >= F.col("_quota"), False)
        .otherwise(rank <= F.col("_quota")),
    )
    return d.drop("_tk", "_h", "_b", "_n", "_before", "_quota")


def _cell_quotas(cells: DataFrame, label: str, share: int) -> DataFrame:
    """Test runs per (class, type) cell: floors of the shares plus the class's leftover
    runs, one each to the cells with the largest remainders. Cells are few (types x 2)."""
    per_class = Window.partitionBy(label)
    scaled = F.col("_cn") * F.lit(share)
    c = cells.select(
        label,
        "_tk",
        F.floor(scaled / HASH_RESOLUTION).alias("_floor"),
        F.pmod(scaled, F.lit(HASH_RESOLUTION)).alias("_rem"),
        # class quota: share * class size, rounded half up, in integer arithmetic
        F.floor((F.sum("_cn").over(per_class) * share + HASH_RESOLUTION // 2) / HASH_RESOLUTION).alias(
            "_k"
        ),
    )
    c = c.withColumn("_left", F.col("_k") - F.sum("_floor").over(per_class))
    by_rem = Window.partitionBy(label).orderBy(F.col("_rem").desc(), "_tk")
    extra = F.when(F.row_number().over(by_rem) <= F.col("_left"), 1).otherwise(0)
    return c.select(label, "_tk", (F.col("_floor") + extra).alias("_quota"))
