"""Jobs over a folder of tables: each applies one operator to a whole table.

Every job has the signature ``job(spark, base)`` and returns one row per document or page
with digests of the operator's output, small enough to compare between two runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millwright.llm import (
    bpe,
    decontamination,
    html,
    near_duplicates,
    phrases,
    prefix_trie,
    quality,
    secrets,
    sharding,
    token_files,
    toxicity,
)
from millwright.llm.batches import batches_of, schema_with, written
from millwright.session import run_dir


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_digests(spark: SparkSession, base: str) -> DataFrame:
    """Token counts and digests of every document's token ids and decoded text."""
    path = default_tokenizer()
    docs = read(spark, base, "documents").select("doc_id", "text")
    encoded = bpe.encode_texts(docs, path).drop("text")
    return bpe.decode_tokens(encoded, path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document, by a model that a fifth of the ids never taught."""
    docs = read(spark, base, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality.train(docs, read(spark, base, "labels").where(~held_out))
    return quality.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, by a model that a third of the ids never taught."""
    docs = read(spark, base, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.train(docs, read(spark, base, "labels").where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    found = decontamination.scan(read(spark, base, "documents"), read(spark, base, "benchmark"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        decontamination.words_hit().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of every document: counts of the known shapes and the places of all."""
    found = secrets.find_secrets(read(spark, base, "documents").select("doc_id", "text")).drop("text")
    known = F.filter("secrets", lambda s: s["order"] < len(secrets.SHAPES))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in secrets.SHAPES
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(secrets.listed(known), 256).alias("base_sha256"),
        secrets.listed(F.col("secrets")).alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, base: str) -> DataFrame:
    """The class of copies and near copies that each document belongs to."""
    found = near_duplicates.classes(read(spark, base, "documents").select("doc_id", "text"))
    return found.select("doc_id", "class_id")


def main_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page."""
    found = html.extract(read(spark, base, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def balanced_shards(spark: SparkSession, base: str, shards: int = 8) -> DataFrame:
    """Documents stored by their source, moved into shards of equal bytes with the fewest moves.

    Shards whose documents change are written anew, whole texts included, and described as
    read back from their files.
    """

    def described(docs: DataFrame, *more: str) -> DataFrame:
        return docs.select(
            "doc_id",
            sharding.text_bytes("text").alias("size"),
            F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
            F.pmod(F.xxhash64("source"), F.lit(shards)).cast("int").alias("old_shard"),
            *more,
        )

    # ids may repeat or be missing, a row's place in its file does not
    origin = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    docs = read(spark, base, "documents").select("*", origin.alias("origin"))
    placed = written(sharding.reshard(described(docs, "origin"), shards), "shards")
    path = f"{run_dir(spark, 'resharded')}/documents"
    changed = sharding.rewrite_shards(docs, placed, path, key="origin").written
    stored = spark.read.schema(schema_with(docs, slot=T.LongType(), shard=T.IntegerType())).parquet(path)
    unchanged = placed.where(~F.col("shard").isin(changed)).drop("origin")
    return described(stored, "shard", "slot").unionByName(unchanged).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "old_shard",
    )


def stored_tokens(spark: SparkSession, base: str, end_id: int = 2) -> DataFrame:
    """Where each document's tokens lie in a compressed token table, and their checksum, as read back."""
    path = f"{run_dir(spark, 'tokens')}/blocks"
    token_files.write_tokens(read(spark, base, "documents"), path, default_tokenizer(), end_id)
    found = token_files.read_documents(spark, path).select(
        "doc_id",
        "start",
        F.floor(F.octet_length("tokens") / 4).alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"),
    )
    with batches_of(spark, 4):
        return written(found, "tokens")


def top_phrases(spark: SparkSession, base: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(read(spark, base, "documents"))


def opening_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every shared or single opening of conversations, with a digest of those that end there."""
    paths = written(prefix_trie.conversation_paths(turns, conversations), "openings")
    ends = F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    found = prefix_trie.prefix_nodes(paths).join(prefix_trie.end_digests(paths), "node", "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"), ends
    )
