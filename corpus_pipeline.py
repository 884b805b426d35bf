"""Prepares a corpus for training: quality, near copies, benchmark leaks, secrets, tokens.

``run(spark, folder)`` applies the stages to the folder's ``documents``. Each stage writes
its rows to the shared folder before the next one reads them, so a lost executor costs at
most the stage that was running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm import bpe, decontamination, near_duplicates, quality, secrets
from millwright.llm.batches import written
from millwright.llm.jobs import default_tokenizer, read

#: Documents below this probability of good quality go.
LEAST_QUALITY = 0.3


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that the quality classifier, taught by ``labels``, rejects."""
    model = quality.train(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"))
    scored = quality.score(docs, model, "_quality")
    return scored.where(F.col("_quality") >= LEAST_QUALITY).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves one document of each group of copies and near copies."""
    return near_duplicates.keep_one(docs)


def remove_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that hold a passage of the ``benchmark``."""
    return decontamination.remove_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets inside the texts and counts their characters anew."""
    masked = secrets.redact(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds each text's token ids, and whether decoding them gives the text back."""
    path = default_tokenizer()
    tokens = bpe.decode_tokens(bpe.encode_texts(docs, path), path, into="_decoded")
    exact = F.col("_decoded") == F.coalesce("text", F.lit(""))
    return tokens.withColumn("exact", exact).drop("_decoded")


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", remove_leaks),
    ("secret scan", mask_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "corpus")
    return docs
