"""Corpus preparation: quality rules, toxicity, near duplicates, packing.

Each stage takes the documents that the one before kept, and all but the last
return documents again.  Labels come from the data folder; documents without a
label teach nothing and are judged like others.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import tokenizer_file
from orderlens.llm.jobs import held_out
from orderlens.llm.near_duplicates import near_duplicate_groups
from orderlens.llm.packing import pack_documents
from orderlens.llm.quality_rules import keeps, rules_from_labels, with_text_statistics
from orderlens.llm.toxicity import toxicity, train_toxicity
from orderlens.session import checkpoint_root


def _labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the learned quality rules keep; null and empty texts go."""
    # Statistics are computed once and stored with the documents; learning reads only them and the ids.
    judged = f"{checkpoint_root(spark)}/statistics-{uuid.uuid4()}"
    with_text_statistics(docs.select(F.struct("*").alias("document"), "text")).drop("text").write.parquet(judged)
    rows = spark.read.parquet(judged)
    rules = rules_from_labels(rows.select("document.doc_id", *(c for c in rows.columns if c != "document")), _labels(spark, sf_dir))
    return rows.where(keeps(rules)).select("document.*")


def keep_civil_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not scored as toxic."""
    model = train_toxicity(docs, _labels(spark, sf_dir).where(~held_out()))
    return docs.where(toxicity(model, F.col("text"))["score"] < 0.5)


def keep_distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates.  Rows that share an id are one document; rows without one stay."""
    kept = near_duplicate_groups(docs).where("kept and doc_id is not null").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns).unionByName(docs.where("doc_id is null"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("toxicity", keep_civil_documents),
    ("near_duplicates", keep_distinct_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    target = f"{checkpoint_root(spark)}/corpus-{spark.sparkContext.applicationId}-{spark.sparkContext._jvm.java.util.UUID.randomUUID()}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
