"""Jobs over a data folder: each applies one operator to its whole table.

``spark`` comes first, then the folder that holds the Parquet tables documents,
labels, pages and embeddings.  Vocabulary files are found through TOKENIZER_DIR.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.byte_bpe import encode_texts, encoding_digests
from orderlens.llm.common import tokenizer_file
from orderlens.llm.html_text import extract_main_text
from orderlens.llm.licenses import find_licenses
from orderlens.llm.near_duplicates import near_duplicate_groups
from orderlens.llm.nearest_vectors import nearest_vectors, usable_vectors
from orderlens.llm.neural_lm import score_texts
from orderlens.llm.packing import pack_documents
from orderlens.llm.quality_rules import judge_quality
from orderlens.llm.sharding import assign_shards
from orderlens.llm.token_counts import count_tokens
from orderlens.llm.toxicity import score_toxicity, train_toxicity

#: One in so many vectors is a query; one in so many labelled documents is kept from training.
QUERY_EVERY, HELD_OUT_OF = 20, 5
#: One in so many documents, by checksum, is kept from the language model.
UNREAD_OF = 7


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % HELD_OUT_OF == 0


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector, by inner product."""
    vectors = usable_vectors(_table(spark, data_dir, "embeddings"))
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the learned quality rules keep it."""
    judged = judge_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *(c for c in judged.columns if c not in first))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    return extract_main_text(_table(spark, data_dir, "pages"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece tokens of every document, and whether they exceed the limit of a context."""
    return count_tokens(_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document names."""
    return find_licenses(_table(spark, data_dir, "documents"))


def document_byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-level tokens and of the text decoded from them."""
    return encoding_digests(encode_texts(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document; shards are nearly equal in bytes."""
    placed = assign_shards(_table(spark, data_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "home_shard"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and toxic spans of every document, learned without the held-out fold."""
    docs = _table(spark, data_dir, "documents")
    model = train_toxicity(docs, _table(spark, data_dir, "labels").where(~held_out()))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted", "spans")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 2048 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to, and whether it stands for it."""
    return near_duplicate_groups(_table(spark, data_dir, "documents"))


def document_language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document by word counts and by the neural language model, learnt without the held-out fold."""
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % UNREAD_OF == 2
    scored = score_texts(_table(spark, data_dir, "documents"), ~held)
    return scored.select("doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
