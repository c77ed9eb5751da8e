"""The operators of this package applied to whole tables of a data folder.

Each function takes the session and the folder and returns one row per document, piece or
neighbour, with checksums in place of long texts and ids, so that results can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm import (alignment, copies, licenses, mixing, neighbours, packing, quality, repeats, secrets, sharding, similar,
                             token_index)
from ledgerwatch.llm.tables import read_table
from ledgerwatch.session import new_run_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
OTHER_TOKENIZER_FILE = "piece_bpe_32k.model"


def tokenizer_path(file: str = TOKENIZER_FILE) -> str:
    """The tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics of each document, and whether it is kept."""
    documents = read_table(spark, data_dir, "documents")
    model = quality.fit_quality(documents, read_table(spark, data_dir, "labels"))
    return quality.judge_documents(documents.select("doc_id", "text"), model).select("doc_id", "quality.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of each document in a mix with tempered shares, and whether it was sampled."""
    return mixing.mix_table(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat earlier passages, and a hash of the words left."""
    found = repeats.remove_repeats(read_table(spark, data_dir, "documents"), window=20)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document and its place in a training sequence of 2048 tokens."""
    return packing.pack(read_table(spark, data_dir, "documents"), tokenizer_path(), capacity=2048, end_id=1).drop("ids")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of each document under links of at least 0.9 Jaccard similarity over three-word shingles."""
    return similar.similarity_classes(read_table(spark, data_dir, "documents"), width=3, percent=90)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents' token ids to wavelet-matrix files and reads each document back."""
    path = new_run_dir(spark, "token-index")
    token_index.write_index(read_table(spark, data_dir, "documents"), path, tokenizer_path(), end_id=0)
    return token_index.read_documents(spark, path)


def secret_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of secrets in each document."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda p: p["rule"] < len(secrets.BASE_RULES))
    found_by = F.transform("secrets", lambda p: p["rule"])
    counts = [(F.size("secrets") - F.size(F.array_remove(found_by, n))).cast("long").alias(f"n_{rule.kind}")
              for n, rule in enumerate(secrets.BASE_RULES)]
    return found.select("doc_id", *counts, F.sha2(secrets.span_list(base), 256).alias("base_sha256"),
                        secrets.span_list(F.col("secrets")).alias("spans"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by largest inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's shard among 40 of near equal bytes, and its slot there."""
    return sharding.assign_shards(read_table(spark, data_dir, "documents"), shards=40)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and labels of each document."""
    found = licenses.find_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "license.*")
    return found.select("doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
                        F.array_min("places").cast("long").alias("first_word"), F.array_max("places").cast("long").alias("last_word"),
                        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")


def text_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of each document, and which row of the group stays."""
    return copies.exact_copies(read_table(spark, data_dir, "documents"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the ids of two tokenizers line up in each document, and how usual its links are in the corpus."""
    return alignment.link_counts(read_table(spark, data_dir, "documents"), tokenizer_path(), tokenizer_path(OTHER_TOKENIZER_FILE))
