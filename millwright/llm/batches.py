"""Arrow batches of texts, cut into pieces of bounded size and split into words; stored steps."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from millwright.session import run_dir

SLICE_BYTES = 4 << 20
ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def schema_with(df: DataFrame, **columns: T.DataType) -> T.StructType:
    """The schema of ``df`` with more columns at its end."""
    return T.StructType([*df.schema.fields, *(T.StructField(k, v) for k, v in columns.items())])


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it if ``df`` already has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_arrays(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [*batch.columns, *columns.values()], names=[*batch.schema.names, *columns]
    )


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder and read again, which cuts its lineage."""
    path = f"{run_dir(df.sparkSession, purpose)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def batches_of(spark: SparkSession, rows: int) -> Iterator[None]:
    """While it lasts, tasks hand Python at most so many rows at once, which saves memory if rows are large."""
    usual = spark.conf.get(ARROW_ROWS)
    spark.conf.set(ARROW_ROWS, rows)
    try:
        yield
    finally:
        spark.conf.set(ARROW_ROWS, usual)


def slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Consecutive rows with about ``most`` bytes of text (one longer text stands alone).

    Yields each slice with its texts; a null text is empty there.
    """
    for batch in batches:
        texts = batch.column(column)
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = (np.cumsum(sizes) - sizes // 2) // most
        cuts = np.flatnonzero(np.diff(part, prepend=-1))
        for start, end in zip(cuts, [*cuts[1:], batch.num_rows]):
            yield batch.slice(start, end - start), pc.fill_null(texts.slice(start, end - start), "")
    # Python workers live on for later tasks
    pa.default_memory_pool().release_unused()


class Words(NamedTuple):
    """Whitespace-separated words of several texts: text i has codes[starts[i]:starts[i + 1]]."""

    codes: np.ndarray
    starts: np.ndarray
    vocabulary: list[str]

    @property
    def rows(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def keep(self, wanted: np.ndarray) -> Words:
        """Without the words whose vocabulary entry is not ``wanted``."""
        kept = wanted[self.codes]
        total = np.concatenate(([0], np.cumsum(kept)))
        return Words(self.codes[kept], total[self.starts], self.vocabulary)


def split_words(texts: pa.Array) -> Words:
    lists = pc.utf8_split_whitespace(texts)
    encoded = lists.flatten().dictionary_encode()
    offsets = lists.offsets.to_numpy().astype(np.int64)
    words = Words(
        encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64),
        offsets - offsets[0],
        encoded.dictionary.to_pylist(),
    )
    return words.keep(np.fromiter(map(bool, words.vocabulary), bool, len(words.vocabulary)))
