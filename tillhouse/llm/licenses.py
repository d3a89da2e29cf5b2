"""Detect license statements with a trained paragraph classifier and confirm them against templates.

A multinomial logistic regression over word n-grams predicts each paragraph's license family. Its weights are sparse
and non-negative, so a paragraph without evidence is *unknown* and surrounding text can't mask a statement. The softmax
temperature and the threshold below which a prediction is unknown are calibrated on held-out examples. A prediction
is confirmed if the paragraph contains enough of the bigrams in one of the family's templates.

The fitted model is applied as a single column expression of built-in functions, so scanning requires no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    concat,
    element_at,
    exists,
    exp,
    get,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm.columns import (
    nested_literal,
    evaluate_once,
    coalesce_empty,
    pack_columns,
    unpack_columns,
)
from tillhouse.llm.license_texts import HARD_NEGATIVES, TEMPLATES, Template
from tillhouse.llm.samples import sample_texts

UNKNOWN = "unknown"
SAMPLE_PARAGRAPHS = 1000
FALSE_POSITIVE_RATE = 0.005
MIN_SIMILARITY = 0.6

# A paragraph ends at a blank line or at a line that ends a sentence. Other line breaks are treated as soft wraps.
PARAGRAPH_BREAK_PATTERN = r"\n(?:(?<=[.!?]\n|[.!?][\x20\r]\n)|[\x20\t\r]*+\n)\s*+"
TOKEN_PATTERN = "[a-z0-9À-ɏ]+"

# Words that carry no signal on their own.
_STOP_WORDS = "a all an and any are as be by can for in is it may no not of or that the this to with you".split()
_LEGAL_TERMS_PATTERN = r"(?i)licen[cs]|copyright|rights|permi[st]|public domain|proprietary|\bcc.?(?:by|0)|gpl"
_VARIANTS_PER_FAMILY = 240
_L1_PENALTY = 1e-4
_GRADIENT_STEPS = 300


@dataclass(frozen=True)
class LicenseModel:
    """A fitted license classifier.

    Each family's logit is its bias plus the ``weights`` of the terms present. The unknown class has a logit of 0.
    """

    families: list[str]
    biases: list[float]
    weights: dict[str, list[float]]
    threshold: float
    templates: Sequence[Template]


def _words(text: str) -> list[str]:
    return re.findall(TOKEN_PATTERN, text.lower().replace("licenc", "licens"))


def _tokenize_column(paragraph: Column) -> Column:
    return regexp_extract_all(
        replace(lower(paragraph), lit("licenc"), lit("licens")), lit(TOKEN_PATTERN), 0
    )


def _extract_bigrams(words: list[str]) -> set[str]:
    return {" ".join(pair) for pair in zip(words, words[1:])}


def _bigram_column(words: Column) -> Column:
    return transform(words, lambda word, i: concat(word, lit(" "), get(words, i + 1)))


def _get_keyword(term: str) -> str:
    """Return the term's longest word that is neither a stop word nor a number, or an empty string."""
    return max(
        (
            word
            for word in term.split()
            if word not in _STOP_WORDS and not word.isdigit()
        ),
        key=len,
        default="",
    )


def _extract_terms(words: list[str]) -> set[str]:
    return set(filter(_get_keyword, {*words, *_extract_bigrams(words)}))


def _term_column(words: Column, vocabulary: Sequence[str]) -> Column:
    return array_distinct(
        F.filter(
            concat(words, _bigram_column(words)),
            lambda term: term.isin(list(vocabulary)),
        )
    )


def _sample_negative_examples(
    sample_df: DataFrame, vocabulary: Sequence[str]
) -> list[set[str]]:
    """Sample one paragraph without legal keywords from each text and return its vocabulary terms."""
    candidates = F.filter(
        split("text", PARAGRAPH_BREAK_PATTERN),
        lambda paragraph: ~paragraph.rlike(_LEGAL_TERMS_PATTERN),
    )
    sampled = array_min(
        transform(
            candidates,
            lambda paragraph: struct(xxhash64(paragraph), paragraph.alias("text")),
        )
    )
    terms_col = evaluate_once(
        _tokenize_column(sampled["text"]), lambda words: _term_column(words, vocabulary)
    )
    return [
        set(terms)
        for _, terms in sorted(sample_df.select("key", terms_col).collect())
        if terms is not None
    ]


def _augment_texts(texts: list[str], rng: np.random.Generator) -> list[set[str]]:
    """Return term sets of the texts with random word dropout, so the model doesn't rely on any single word."""
    originals = [_words(texts[i % len(texts)]) for i in range(_VARIANTS_PER_FAMILY)]
    variants = [
        [word if rng.random() > 0.06 else "?" for word in words] for words in originals
    ]
    return [
        _extract_terms(masked) & _extract_terms(words)
        for masked, words in zip(variants, originals, strict=True)
    ]


def _softmax_with_unknown(logits: np.ndarray) -> np.ndarray:
    """Compute the softmax over the families, with the unknown class appended as the last column."""
    padded = np.pad(logits, ((0, 0), (0, 1)))
    exp_logits = np.exp(padded - padded.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _fit_weights(
    features: np.ndarray, labels: np.ndarray, n_families: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit non-negative, L1-regularized weights and unconstrained biases by projected gradient descent with AdaGrad."""
    design = np.pad(features, ((0, 0), (0, 1)), constant_values=1)
    one_hot = np.eye(n_families + 1, dtype=np.float32)[labels]
    weights = np.zeros((design.shape[1], n_families), dtype=np.float32)
    squared_grad_sum = np.full_like(weights, 1e-8)
    for _ in range(_GRADIENT_STEPS):
        gradient = (
            design.T
            @ (_softmax_with_unknown(design @ weights) - one_hot)[:, :-1]
            / len(design)
        )
        gradient[:-1] += _L1_PENALTY
        squared_grad_sum += gradient**2
        weights -= gradient / np.sqrt(squared_grad_sum)
        weights[:-1] = weights[:-1].clip(0)
    return weights[:-1], weights[-1]


def _calibrate(
    logits: np.ndarray, labels: np.ndarray, false_positive_rate: float
) -> tuple[float, float]:
    """Return the maximum-likelihood temperature and the threshold for ``false_positive_rate`` on held-out examples."""

    def log_likelihood(temperature: float) -> float:
        return np.log(
            _softmax_with_unknown(logits / temperature)[np.arange(len(labels)), labels]
            + 1e-12
        ).sum()

    temperature = max(np.geomspace(0.5, 4, 31), key=log_likelihood)
    negative_scores = _softmax_with_unknown(
        logits[labels == logits.shape[1]] / temperature
    )[:, :-1].max(axis=1)
    return float(temperature), max(
        0.5, float(np.quantile(negative_scores, 1 - false_positive_rate))
    )


def fit_license_model(
    docs: DataFrame,
    text_col: str = "text",
    key_col: str = "doc_id",
    templates: Sequence[Template] = TEMPLATES,
    sample_paragraphs: int = SAMPLE_PARAGRAPHS,
    false_positive_rate: float = FALSE_POSITIVE_RATE,
    seed: int = 0,
) -> LicenseModel:
    """Train the classifier on augmented ``templates`` and calibrate it on a 20% holdout set.

    The unknown class is trained on built-in hard negatives and at most ``sample_paragraphs`` non-license paragraphs
    from ``docs``, which may be empty.
    """
    rng = np.random.default_rng(seed)
    families = sorted({template.family for template in templates})
    vocabulary = sorted(
        {
            term
            for template in templates
            for term in _extract_terms(_words(template.text))
        }
    )
    by_class = [
        _augment_texts(
            [template.text for template in templates if template.family == family], rng
        )
        for family in families
    ]
    sampled_negatives = _sample_negative_examples(
        sample_texts(docs, text_col, key_col, sample_paragraphs, seed), vocabulary
    )
    by_class.append(
        _augment_texts(list(HARD_NEGATIVES), rng)
        + _augment_texts(list(HARD_NEGATIVES), rng)
        + sampled_negatives
    )
    features = np.array(
        [
            [term in terms for term in vocabulary]
            for group in by_class
            for terms in group
        ],
        np.float32,
    )
    labels = np.repeat(np.arange(len(by_class)), [len(group) for group in by_class])

    held_out = rng.random(len(labels)) < 0.2
    weights, biases = _fit_weights(
        features[~held_out], labels[~held_out], len(families)
    )
    temperature, threshold = _calibrate(
        features[held_out] @ weights + biases, labels[held_out], false_positive_rate
    )
    sparse_weights = {
        term: (row / temperature).tolist()
        for term, row in zip(vocabulary, weights, strict=True)
        if row.any()
    }
    return LicenseModel(
        families, (biases / temperature).tolist(), sparse_weights, threshold, templates
    )


def _predict_family(model: LicenseModel, words: Column) -> Column:
    """Return a struct with the most likely ``family`` and its ``probability``."""
    weights = nested_literal(model.weights, "map<string, array<double>>")
    logits = aggregate(
        _term_column(words, list(model.weights)),
        nested_literal(model.biases, "array<double>"),
        lambda acc, term: zip_with(
            acc, weights[term], lambda logit, weight: logit + weight
        ),
    )

    def get_top_prediction(values: Column) -> Column:
        max_logit = array_max(values)
        exp_sum = aggregate(
            values, exp(-max_logit), lambda acc, logit: acc + exp(logit - max_logit)
        )
        family = element_at(
            lit(model.families), array_position(values, max_logit).cast("int")
        )
        return struct((1 / exp_sum).alias("probability"), family.alias("family"))

    return evaluate_once(logits, get_top_prediction)


def _find_closest_template(
    model: LicenseModel, words: Column, family: Column
) -> Column:
    """Return the ``license`` and ``similarity`` of the family's best-matching template.

    Similarity is the fraction of the template's bigrams that appear in ``words``.
    """
    by_family = {name: [] for name in model.families}
    for template in model.templates:
        by_family[template.family].append(
            {
                "license": template.license,
                "pairs": sorted(_extract_bigrams(_words(template.text))),
            }
        )

    def score_template(bigrams: Column, template: Column) -> Column:
        overlap = size(array_intersect(bigrams, template["pairs"]))
        similarity = overlap / greatest(size(template["pairs"]), lit(1))
        return struct(
            similarity.alias("similarity"),
            size(template["pairs"]),
            template["license"].alias("license"),
        )

    templates = nested_literal(
        by_family, "map<string, array<struct<license: string, pairs: array<string>>>>"
    )[family]
    return array_max(
        evaluate_once(
            _bigram_column(words),
            lambda bigrams: transform(templates, lambda t: score_template(bigrams, t)),
        )
    )


def license_findings(
    text_col: Column | str, model: LicenseModel, min_similarity: float = MIN_SIMILARITY
) -> Column:
    """Scan the full text and return an array with one struct per paragraph not classified as unknown.

    Each struct contains the zero-based ``paragraph`` index, the ``family`` and its ``probability``, the closest
    template's ``license`` and ``similarity``, and a ``confirmed`` flag, set when that reaches ``min_similarity``.
    """
    keywords = sorted(set(map(_get_keyword, model.weights)))

    def build_finding(index: Column, prediction: Column, best_match: Column) -> Column:
        return struct(
            index.alias("paragraph"),
            prediction["family"].alias("family"),
            prediction["probability"].alias("probability"),
            best_match["license"].alias("license"),
            best_match["similarity"].alias("similarity"),
            (best_match["similarity"] >= min_similarity).alias("confirmed"),
        )

    def classify(index: Column, words: Column) -> Column:
        def confirm(prediction: Column) -> Column:
            best_match = _find_closest_template(model, words, prediction["family"])
            above_threshold = prediction["probability"] > model.threshold
            return when(
                above_threshold,
                evaluate_once(
                    best_match,
                    lambda template: build_finding(index, prediction, template),
                ),
            )

        # Every weighted term contains a keyword, so paragraphs without one are unknown and can skip n-gram generation.
        return when(
            exists(words, lambda word: word.isin(keywords)),
            evaluate_once(_predict_family(model, words), confirm),
        )

    def scan_paragraph(paragraph: Column, index: Column) -> Column:
        return evaluate_once(
            _tokenize_column(paragraph), lambda words: classify(index, words)
        )

    return array_compact(
        transform(
            split(coalesce_empty(text_col), PARAGRAPH_BREAK_PATTERN), scan_paragraph
        )
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    text_col: str = "text",
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Add ``license_findings``, plus the ``license_family`` and ``license`` of the most likely confirmed finding.

    Both are ``unknown`` if no finding is confirmed, including for null and empty text. Ties go to the earliest
    finding. Rows are scanned independently, so duplicate rows get identical results and empty input gives empty
    output. Existing columns with these names are overwritten.
    """
    packed_df = pack_columns(
        docs, findings=license_findings(text_col, model, min_similarity)
    )
    ranked = transform(
        F.filter("findings", lambda finding: finding["confirmed"]),
        lambda finding: struct(-finding["probability"], finding.alias("finding")),
    )
    best_finding = array_min(ranked)["finding"]
    return unpack_columns(
        packed_df,
        license_family=coalesce(best_finding["family"], lit(UNKNOWN)),
        license=coalesce(best_finding["license"], lit(UNKNOWN)),
        license_findings=col("findings"),
    )
