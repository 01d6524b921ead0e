"""Runnable jobs over the tables of a folder: each takes the session and the folder."""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.mixing import mix_documents
from starload.llm.neighbours import nearest
from starload.llm.packing import pack_documents
from starload.llm.quality import MEASURES, judge_documents
from starload.llm.repeats import remove_repeats
from starload.llm.secrets import find_secrets
from starload.llm.sharding import shard_documents
from starload.llm.simhash import near_duplicates
from starload.llm.token_files import check_token_files, write_token_files
from starload.session import shared_folder


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mix_documents(documents(spark, folder)).select("doc_id", "size", "source_size", "target", taken, "source", "copies")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4096 tokens."""
    return pack_documents(documents(spark, folder), tokenizer_file()).drop("ids")


def documents_in_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Positions and checksums of all documents, read back from the token files written of them."""
    files = f"{shared_folder(spark)}/token-files/{uuid4().hex}"
    write_token_files(documents(spark, folder), files, tokenizer_file())
    return check_token_files(spark, files)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    groups = near_duplicates(documents(spark, folder))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    return judge_documents(documents(spark, folder)).select("doc_id", *MEASURES, "base_failed", "kept", "host", "host_failure")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in every document: counts by kind and all spans in order."""
    spans = F.col("spans")
    listed = lambda kept: F.array_join(F.transform(kept, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    sure = F.filter(spans, lambda s: s["kind"].isin("assign", "access", "hex"))
    return find_secrets(documents(spark, folder)).select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(sure), 256).alias("base_sha256"), listed(spans).alias("spans"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of nearly equal size: where each document goes, with a checksum of its text there."""
    return shard_documents(documents(spark, folder)).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(vectors.where("vec_id % 20 = 0"), vectors)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur more than once."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeats(documents(spark, folder)).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
