"""Corpus preprocessing pipeline: quality filtering, near-deduplication, secret redaction, source mixing, tokenization.

Each stage consumes the output of the previous one. All stages but the last preserve their input columns,
regardless of column names, and every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, length, size, when

from tillhouse.llm.columns import pack_columns, unpack_columns, word_count
from tillhouse.llm.mixing import plan_mixture, repeat_rows
from tillhouse.llm.quality_rules import apply_quality_rules, learn_quality_rules
from tillhouse.llm.queries import SOURCE_WEIGHTS, read_table
from tillhouse.llm.secrets import redact_secrets, scan_secrets
from tillhouse.llm.sentence_pieces import SentencePieceTokenizer
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.session import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with quality rules learned from the ``labels`` table. Null and empty texts are dropped too."""
    rules = learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    return unpack_columns(
        apply_quality_rules(pack_columns(docs, text=col("text")), rules).filter("kept")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and SimHash near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update ``n_chars``. All other rows pass through unchanged."""
    scanned_df = scan_secrets(
        pack_columns(
            docs, doc_id=col("doc_id"), text=col("text"), n_chars=col("n_chars")
        )
    )
    n_chars = when(size("secrets") > 0, length("text")).otherwise(col("n_chars"))
    return unpack_columns(
        scanned_df.withColumn("text", redact_secrets()),
        text=col("text"),
        n_chars=n_chars,
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the target source weights. Copies keep their ``doc_id``."""
    packed_df = pack_columns(
        docs, doc_id=col("doc_id"), source=col("source"), size=word_count("text")
    )
    return unpack_columns(
        repeat_rows(plan_mixture(packed_df, SOURCE_WEIGHTS, col("size")))
    )


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text into SentencePiece ``ids`` and count them in ``n_tokens``. Both are null for null text."""
    encoded_df = docs.select(
        "doc_id",
        "lang",
        "source",
        SentencePieceTokenizer(spark).encode("text").alias("ids"),
    )
    return encoded_df.withColumn("n_tokens", array_size("ids").cast("long"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("secret_scan", redact_credentials),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the documents in ``sf_dir``, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
