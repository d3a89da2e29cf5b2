"""Jobs that run each corpus operator on a directory of tables with production settings.

The directory contains ``documents.parquet`` and, for some jobs, ``labels``, ``embeddings`` or ``pages`` Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_size,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)

from tillhouse.llm.columns import coalesce_empty, word_count
from tillhouse.llm.licenses import fit_license_model, scan_licenses
from tillhouse.llm.main_text import extract_main_text, fit_block_weights
from tillhouse.llm.mixing import plan_mixture
from tillhouse.llm.perplexity import score_texts
from tillhouse.llm.pitman_yor import fit_language_model
from tillhouse.llm.quality_rules import apply_quality_rules, learn_quality_rules
from tillhouse.llm.secrets import DETECTORS, STRONG_DETECTORS, scan_secrets
from tillhouse.llm.sentence_pieces import SentencePieceTokenizer
from tillhouse.llm.sharding import assign_shards
from tillhouse.llm.simhash import near_duplicate_groups
from tillhouse.llm.spherical_caps import embedding_groups
from tillhouse.sources.files import StorageDirectory

NUM_SHARDS = 16
SOURCE_WEIGHTS = (5, 2, 1)
NUM_FOLDS = 5
HELD_OUT_FOLD = 1

_WORTH_SHARING = 4 * 2**20
_ROW_GROUP_BYTES = 128 * 2**20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table. A single small file may have only one row group, so it is repartitioned to use all cores."""
    path = f"{folder}/{name}.parquet"
    df = spark.read.parquet(path)
    if (
        len(df.inputFiles()) == 1
        and _WORTH_SHARING
        < StorageDirectory(spark, folder).size_of([path])
        <= _ROW_GROUP_BYTES
    ):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules learned from the labels."""
    docs = read_table(spark, folder, "documents")
    evaluated = apply_quality_rules(
        docs, learn_quality_rules(docs, read_table(spark, folder, "labels"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def shard_manifest(
    spark: SparkSession, folder: str, shards: int = NUM_SHARDS
) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle, with its size and checksum for verification."""
    text_bytes = coalesce_empty("text").cast("binary")
    size = (octet_length(text_bytes).cast("long") + 1).alias("size")
    checksum = crc32(text_bytes).alias("text_crc32")
    docs = read_table(spark, folder, "documents").select("doc_id", size, checksum)
    law_col = lit("rows").alias("law")
    grown_shard_col = lit(None).cast("int").alias("grown_shard")
    return assign_shards(docs, shards).select(
        *docs.columns, law_col, "shard", "slot", grown_shard_col
    )


def token_ids(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token IDs and whether they decode back to the original text."""
    tokenizer = SentencePieceTokenizer(spark, model_path)
    encoded = read_table(spark, folder, "documents").select(
        "doc_id", "text", tokenizer.encode("text").alias("ids")
    )
    round_trip = tokenizer.decode("ids").eqNullSafe(col("text")).alias("round_trip")
    return encoded.select(
        "doc_id", "ids", array_size("ids").cast("long").alias("n_tokens"), round_trip
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report the credentials in each document: counts and a digest of the strong matches, plus all spans.

    Strong matches are reported with their full match range, so an assignment starts at the variable name.
    """
    kinds = lit([detector.kind for detector in DETECTORS])

    def to_sortable_label(span: Column) -> Column:
        start = when(span.strong, span.match_start).otherwise(span.start)
        label = concat_ws(":", span.kind, start, span.end)
        return struct(
            start.alias("start"),
            array_position(kinds, span.kind).alias("kind"),
            label.alias("label"),
        )

    def format_spans(spans: Column) -> Column:
        return array_join(sort_array(transform(spans, to_sortable_label))["label"], ",")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return scan_secrets(
        read_table(spark, folder, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *[count_spans(detector.kind) for detector in STRONG_DETECTORS],
        sha2(format_spans(F.filter("secrets", lambda span: span.strong)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license and the paragraphs that contain a license statement."""
    docs = read_table(spark, folder, "documents")
    scanned = scan_licenses(docs, fit_license_model(docs))
    return scanned.select("doc_id", "license_family", "license", "license_findings")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return how many words each document contributes to a mixture with weights 5, 2, 1 cycled over sorted sources."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "source", word_count("text").alias("size")
    )
    mixture = plan_mixture(docs, SOURCE_WEIGHTS, col("size")).withColumn(
        "taken", col("size") * col("copies")
    )
    return mixture.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate embeddings within each label."""
    return embedding_groups(read_table(spark, folder, "embeddings"), within="label")


def text_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a language model trained on four of the five folds."""
    is_held_out = crc32(col("doc_id").cast("string")) % NUM_FOLDS == HELD_OUT_FOLD
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", is_held_out.eqNullSafe(True).alias("held_out")
    )
    model = fit_language_model(docs.filter(~col("held_out")))
    scored = score_texts(docs, model).withColumn(
        "train_tokens", lit(model.tokens).cast("long")
    )
    count_cols = ["n_tokens", "n_known", "train_tokens"]
    return scored.select(
        "doc_id", "held_out", *count_cols, "base_score", "score", "perplexity"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, folder, "pages")
    extracted = extract_main_text(pages, weights=fit_block_weights(pages))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )
