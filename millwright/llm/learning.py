"""Labelled samples and scores shared by the text classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, target: str, most: int, key: str = "doc_id") -> DataFrame:
    """Documents with a label, ``most`` at the most, half of them from either class.

    Rows are chosen by the hash of their id, so the sample doesn't depend on partitioning.
    The chosen labels are at most ``most`` rows, hence the broadcast; rows without a label
    or an id aren't used.
    """

    def side(value: int) -> DataFrame:
        rows = labels.where((F.col(target) == value) & F.col(key).isNotNull()).select(key, target)
        return rows.orderBy(F.xxhash64(key), key).limit(most // 2)

    chosen = side(0).unionByName(side(1)).dropDuplicates([key])
    return docs.join(F.broadcast(chosen), key)


def log_odds(labels: DataFrame, target: str) -> float:
    """Log odds of class 1 among all labels, with one row of each class added."""
    ones, rows = labels.select(F.sum(target), F.count(target)).first()
    ones = ones or 0
    return float(np.log((ones + 1) / (rows - ones + 1)))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
