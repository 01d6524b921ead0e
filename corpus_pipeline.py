"""From collected documents to packed training sequences, in five stages.

Every stage takes the documents that its predecessor kept. ``run`` chains them
and writes each result, so that a stage reads files and not its predecessors'
work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.llm.mixing import mix_documents, take_mix
from starload.llm.packing import pack_documents
from starload.llm.quality import keep_good_documents
from starload.llm.queries import documents, tokenizer_file
from starload.llm.secrets import redact_secrets
from starload.llm.simhash import drop_near_duplicates
from starload.llm.storage import stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and whose host does."""
    return keep_good_documents(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def documents_without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced."""
    return redact_secrets(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return take_mix(docs, mix_documents(docs))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokens of all documents with their places in training sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("secret scan", documents_without_secrets),
    ("source mix", mixed_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
