"""Prepares the documents of a data folder for training a language model.

Each stage works on all documents that the one before kept.  Its result is written to the
shared working folder and read again, so a stage that fails doesn't cost the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.llm import mixing, packing, quality, queries, secrets, similar
from ledgerwatch.llm.tables import free_name, read_table
from ledgerwatch.session import new_run_dir


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    model = quality.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    name = free_name(docs.columns, "quality")
    return quality.judge_documents(docs, model, name).where(f"{name}.kept").select(*docs.columns)


def one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates: the one with the smallest ``doc_id``."""
    return similar.first_of_each_class(docs, width=5, percent=80)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked."""
    return secrets.mask_secrets(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents sampled to the target shares of sources, languages and topics."""
    return mixing.mix_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences: the token ids of each piece and its place."""
    return packing.pack(docs, queries.tokenizer_path(), with_ids=True)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", one_of_each_class),
    ("secrets", without_secrets),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table and returns the last one's result."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
