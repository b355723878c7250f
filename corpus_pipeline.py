"""Prepare a corpus for training: filter, deduplicate, decontaminate, mask and pack.

Each stage takes the session, the documents its predecessor kept and the folder with the
other tables. All but the last return the columns of ``documents``. Stages are written as
Parquet and read again, so a stage is not repeated for the next one.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.config import lake_path
from ledgerlake.llm.cotraining import fit_quality_model, good_documents
from ledgerlake.llm.decontamination import clean_documents
from ledgerlake.llm.ngram_join import ngram_jaccard_join
from ledgerlake.llm.packing import pack_documents
from ledgerlake.llm.secret_links import mask_secrets
from ledgerlake.llm.sizes import small_side
from ledgerlake.operators.classify import REPEATED, REQUIRED_FAILED, mark_repeated
from ledgerlake.sources.tables import read_table


def quality_classifier(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents of low quality and toxic ones."""
    return good_documents(docs, fit_quality_model(docs, read_table(spark, base_dir, "labels")))


def near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near copies.

    Rows whose id is NULL or repeated are told apart by their texts and give way to others;
    rows with equal id and text are one document.
    """
    # Plain names, since the documents may have any others.
    names = {name: f"c{i}" for i, name in enumerate(docs.columns)}
    own_id, text = names["doc_id"], names["text"]
    rows = docs.toDF(*names.values()).withColumn(REQUIRED_FAILED, F.col(own_id).isNull())
    by_hash = F.expr(f"xxhash64({own_id}, {text}) & {2**63 - 1} | {2**62}")
    rows = (
        mark_repeated(rows, own_id)
        .withColumn("odd", F.col(REQUIRED_FAILED) | F.col(REPEATED))
        .withColumn("key", F.when(F.col("odd"), by_hash).otherwise(F.col(own_id)))
    )
    linked = ngram_jaccard_join(rows, "key", text, count_links=False)
    copies = linked.where("component_id <> doc_id").select(F.col("doc_id").alias("key")).distinct().checkpoint()
    kept = rows.join(small_side(copies, 16), "key", "left_anti")
    kept = kept.where("NOT odd").unionByName(kept.where("odd").dropDuplicates(["key"]))
    return kept.select(*[F.col(c).alias(name) for name, c in names.items()])


def decontamination(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return clean_documents(docs, read_table(spark, base_dir, "benchmark"))


def secret_masking(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Mask credentials; every document stays."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def packing(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Place all documents in token sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality_classifier", quality_classifier),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secret_masking", secret_masking),
    ("packing", packing),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the packed pieces."""
    folder = lake_path(spark, base_dir, "corpus", uuid.uuid4().hex)
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
