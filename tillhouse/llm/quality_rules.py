"""Quality filtering with interpretable rules learned from labelled documents.

Text statistics are computed once, in the task that reads the text. Two fixed base rules reject texts that are too short
or too repetitive. A decision list, learned from a bounded sample, classifies the rest in a single Spark expression.
"""

from __future__ import annotations

import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, greatest, lit

from tillhouse.llm.columns import coalesce_empty, pack_columns, unpack_columns
from tillhouse.llm.decision_list import DecisionList, learn_decision_list
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.sampling import uniform_sample
from tillhouse.session import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SAMPLE_ROWS = 20_000

# Byte values included in each count. A word character is any byte except whitespace and UTF-8 continuation bytes.
_BYTE_CLASSES = {
    "word_chars": bytes(
        byte
        for byte in range(256)
        if byte >> 6 != 2 and chr(byte) not in string.whitespace
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_marks": b".,;:!?",
}
_BYTE_CLASS_MASKS = np.array(
    [[byte in members for byte in range(256)] for members in _BYTE_CLASSES.values()],
    dtype=np.int64,
)

COUNT_COLUMNS = (
    "n_words",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_BYTE_CLASSES,
)

# Features available to the rules in addition to the word count, as (numerator, denominator) pairs.
RATIO_FEATURES = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "marks_per_word": ("n_marks", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
}


def _count_words_in_repeated_trigrams(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    if len(trigram_counts) == len(trigrams):
        return 0
    is_repeated = (
        np.fromiter(map(trigram_counts.get, trigrams), np.int64, len(trigrams)) > 1
    )
    return np.count_nonzero(np.convolve(is_repeated, np.ones(3, dtype=bool)))


def _compute_text_counts(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    byte_class_counts = _BYTE_CLASS_MASKS @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    repeated_words = _count_words_in_repeated_trigrams(words)
    repeated_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len(set(words)),
        repeated_words,
        len(lines),
        repeated_lines,
        *byte_class_counts,
    )


def text_counts(text: Column | str) -> Column:
    """Return a struct of ``COUNT_COLUMNS`` computed over the full text.

    Words are split on ASCII whitespace, and null text is treated as empty. ``n_lines`` counts non-blank lines,
    ``n_dup_lines`` counts duplicates of an earlier line, and ``n_repeat_words`` counts words in any repeated trigram.
    """

    @arrow_udf(", ".join(f"{name} long" for name in COUNT_COLUMNS))
    def compute_counts(texts: pa.Array) -> pa.Array:
        rows = np.array(
            [_compute_text_counts(text.as_py()) for text in texts], dtype=np.int64
        ).reshape(-1, len(COUNT_COLUMNS))
        return pa.StructArray.from_arrays(
            [pa.array(column) for column in rows.T], COUNT_COLUMNS
        )

    # Mark the UDF as nondeterministic so Spark doesn't inline it into a downstream filter and evaluate it twice.
    return compute_counts.asNondeterministic()(coalesce_empty(text).cast("binary"))


def _build_features(counts: Column) -> dict[str, Column]:
    ratios = {
        name: counts[numerator] / greatest(counts[denominator], lit(1))
        for name, (numerator, denominator) in RATIO_FEATURES.items()
    }
    return {"n_words": counts["n_words"], **ratios}


def _fails_base_rules(counts: Column) -> Column:
    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
    )
    return (counts["n_words"] < MIN_WORDS) | is_repetitive


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    label: str = "quality",
    sample_rows: int = SAMPLE_ROWS,
    seed: int = 0,
) -> DecisionList:
    """Learn rejection rules from a uniform sample of at most ``sample_rows`` labelled documents.

    A label of 0 marks a bad document. Null labels, null keys and documents that fail the base rules are excluded from
    training. Duplicate keys count once, with their lowest label. Unless both classes are present, the decision list
    is empty and rejects nothing.
    """
    labels_by_key = (
        labels.groupBy(col(key).alias("key"))
        .agg((F.min(label).cast("int") == 0).alias("bad"))
        .dropna()
    )
    texts = docs.select(col(key).alias("key"), col(text).alias("text"))
    matched_labels = materialize(
        lookup_join(labels_by_key, texts.select("key").distinct(), "key", "left_semi")
    )
    sampled = texts.join(
        broadcast(uniform_sample(matched_labels, ["key"], sample_rows, seed)), "key"
    )

    counts = col("counts")
    by_key = sampled.withColumn("counts", text_counts("text")).groupBy("key", "bad")
    counts_df = by_key.agg(F.min(counts).alias("counts"))
    features = _build_features(counts)
    examples = sorted(
        counts_df.filter(~_fails_base_rules(counts))
        .withColumns(features)
        .drop("counts")
        .collect()
    )
    columns = {
        name: np.array([example[name] for example in examples], dtype=float)
        for name in features
    }
    return learn_decision_list(
        columns, np.array([example.bad for example in examples], dtype=bool), seed
    )


def apply_quality_rules(
    docs: DataFrame, rules: DecisionList, text: str = "text"
) -> DataFrame:
    """Add ``COUNT_COLUMNS``, ``base_failed``, the first learned ``rule`` that rejects the text, and ``kept``.

    Rows are evaluated independently with no shuffle, so duplicate rows get the same result and empty input produces
    empty output. Null and empty texts have zero counts and fail the base rules. Input columns with the added names
    are replaced.
    """
    counts = col("counts")
    base_failed = _fails_base_rules(counts)
    rule = rules.first_match(_build_features(counts))
    return unpack_columns(
        pack_columns(docs, counts=text_counts(text)),
        **{name: counts[name] for name in COUNT_COLUMNS},
        base_failed=base_failed,
        rule=rule,
        kept=~base_failed & rule.isNull(),
    )
