"""Credential detection by pairing nearby identifiers, secrets and endpoints.

*Strong* patterns identify a credential on their own. Others, such as a username, host or short password, are common
in harmless text. These *weak* candidates are reported only when a candidate with a complementary role is nearby in
the same *scope*, a run of text with no blank line or section heading. A secret pairs with an identifier or an
endpoint, and vice versa.

Only built-in Spark functions are used. Texts that cannot contain a finding are never shuffled.
"""

from __future__ import annotations

import operator
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    floor,
    get,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.columns import (
    evaluate_once,
    coalesce_empty,
    pack_columns,
    unpack_columns,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.session import materialize


@dataclass(frozen=True)
class Detector:
    """A two-part Java regex with no capturing groups. ``value`` matches the span and ``lead`` is its required prefix.

    Matches are leftmost and non-overlapping. Those with a value shorter than ``min_length`` are then dropped. ``cue``
    is a much cheaper prefilter pattern that must match every text the full pattern matches.
    """

    kind: str
    role: str
    lead: str
    value: str
    cue: str = ""
    strong: bool = False
    min_length: int = 1


SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"

_ASSIGNMENT_OPERATOR = r"""["']?\x20*+[:=]\x20*+["']?"""
_SCHEME = "(?<![A-Za-z0-9])[a-z][a-z0-9+]{1,15}+://"
_HOST = "[A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]+)?"
_SIGN, _LONG_RUN = "[:=]", "[+-z]{24}"


def _assignment_pattern(name_pattern: str) -> str:
    return f"(?<![A-Za-z])(?i:{name_pattern}){_ASSIGNMENT_OPERATOR}"


_SECRET_ASSIGNMENT = f"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}"
_ACCOUNT_ASSIGNMENT = _assignment_pattern(
    "user(?:_?name)?|login|uid|(?:user|client|app|account|key)_?s?id"
)

STRONG_DETECTORS = (
    Detector(
        "assign",
        SECRET,
        _SECRET_ASSIGNMENT,
        "[A-Za-z0-9+/_.=-]+",
        _SIGN,
        strong=True,
        min_length=6,
    ),
    Detector("access", IDENTIFIER, "", "AKIA[A-Z0-9]{16,}", "AKIA", strong=True),
    Detector("hex", SECRET, "", "[0-9a-f]{24,}", _LONG_RUN, strong=True),
)
WEAK_DETECTORS = (
    Detector(
        "secret_key",
        SECRET,
        "(?<![A-Za-z0-9+/])",
        "(?![0-9a-f]{32})[A-Za-z0-9+/]{32,}+={0,2}",
        _LONG_RUN,
    ),
    Detector(
        "passphrase",
        SECRET,
        _assignment_pattern("pass(?:word|wd|phrase)?|pwd|pin"),
        r"""[^\s"',;]{3,}""",
        _SIGN,
    ),
    Detector("url_password", SECRET, r"://[^\s:/@]++:", r"[^\s/@]++(?=@)", _SIGN),
    Detector("account", IDENTIFIER, _ACCOUNT_ASSIGNMENT, "[A-Za-z0-9_.@-]{2,}"),
    Detector(
        "session_access",
        IDENTIFIER,
        "(?<![A-Za-z0-9])",
        "ASIA[A-Z0-9]{16}(?![A-Za-z0-9])",
    ),
    Detector("url_user", IDENTIFIER, "://", r"[^\s:/@]++(?=:[^\s/@]++@)"),
    Detector("url_host", ENDPOINT, rf"{_SCHEME}(?:[^\s/@]++@)?", _HOST),
    Detector(
        "host",
        ENDPOINT,
        _assignment_pattern("host(?:name)?|server|endpoint") + f"(?!{_SCHEME})",
        _HOST,
    ),
)
DETECTORS = STRONG_DETECTORS + WEAK_DETECTORS

# Matches the line break before a blank line, an INI section header or a YAML document marker.
SCOPE_BREAK = r"\n(?=[\x20\t\r]*+\n|\[[^\[\]\n]++\]|---)"
MAX_PAIR_DISTANCE = 256

_TEXT_KEY = "text_key"
_SPAN_SCHEMA = "struct<kind:string,role:string,strong:boolean,start:long,end:long,byte_start:long,byte_end:long,match_start:long>"


def _may_contain_secret(detectors: Sequence[Detector]) -> Column:
    """Check whether the text matches a strong or secret-role detector, a precondition for any finding."""
    patterns_by_cue = defaultdict(list)
    for detector in detectors:
        if detector.strong or detector.role == SECRET:
            patterns_by_cue[detector.cue].append(f"(?:{detector.lead}{detector.value})")
    conditions = [
        col("text").rlike(cue) & col("text").rlike("|".join(patterns))
        for cue, patterns in patterns_by_cue.items()
    ]
    return reduce(operator.or_, conditions, lit(False))


def _extract_matches(prefix_pattern: str, value_pattern: str) -> Column:
    """Extract each full match, its value and its ``stride``: the text from the previous match's end to this one's end."""
    pattern = lit(rf"\G(?s:.*?)({prefix_pattern}({value_pattern}))")
    return arrays_zip(
        regexp_extract_all("text", pattern, 0).alias("stride"),
        regexp_extract_all("text", pattern, 1).alias("whole"),
        regexp_extract_all("text", pattern, 2).alias("value"),
    )


def _find_candidates(texts: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return one row per match with its ``scope`` and offsets. Offsets come from a running sum of stride lengths."""
    match_arrays = [
        *[_extract_matches(detector.lead, detector.value) for detector in detectors],
        _extract_matches("", SCOPE_BREAK),
    ]
    matches = (
        texts.select(
            _TEXT_KEY, posexplode(array(*match_arrays)).alias("detector", "matches")
        )
        .select(_TEXT_KEY, "detector", posexplode("matches").alias("match_no", "match"))
        .select(
            _TEXT_KEY,
            "detector",
            "match_no",
            length("match.stride").alias("stride"),
            length("match.whole").alias("match_length"),
            length("match.value").alias("length"),
            octet_length("match.stride").alias("byte_stride"),
            octet_length("match.value").alias("byte_length"),
        )
        .distinct()
        .repartition(_TEXT_KEY)
    )
    running_window = Window.partitionBy(_TEXT_KEY, "detector").orderBy("match_no")
    scope_id = count_if(col("detector") == len(detectors)).over(
        Window.partitionBy(_TEXT_KEY).orderBy("start")
    )
    detector_cols = {
        field: get(
            lit([getattr(detector, field) for detector in detectors]), "detector"
        )
        for field in ("kind", "role", "strong", "min_length")
    }
    return (
        matches.withColumns(
            {
                "end": F.sum("stride").over(running_window),
                "byte_end": F.sum("byte_stride").over(running_window),
            }
        )
        .withColumns(
            {
                "start": col("end") - col("length"),
                "byte_start": col("byte_end") - col("byte_length"),
            }
        )
        .withColumns(
            {
                "match_start": col("end") - col("match_length"),
                "scope": scope_id,
                **detector_cols,
            }
        )
        .filter(col("length") >= col("min_length"))
    )


def _find_paired_candidates(candidates: DataFrame, max_distance: int) -> DataFrame:
    """Return weak candidates with a complementary candidate within ``max_distance`` characters in the same scope.

    This is an interval join on bins of ``max_distance`` characters. A candidate's search range is wider than a bin,
    so checking each bin's minimum start and maximum end is enough. This avoids a quadratic join on dense matches.
    """

    def explode_bins(start: Column, end: Column) -> Column:
        return explode(sequence(floor(start / max_distance), floor(end / max_distance)))

    is_secret = col("role") == SECRET
    join_keys = [_TEXT_KEY, "scope", "bin", "secret_part"]
    low = col("start") - max_distance
    high = col("end") + max_distance
    bin_bounds = (
        candidates.withColumns(
            {"bin": explode_bins(col("start"), col("end")), "secret_part": is_secret}
        )
        .groupBy(*join_keys)
        .agg(F.min("start").alias("first_start"), F.max("end").alias("last_end"))
    )
    weak_candidates = candidates.filter(~col("strong")).withColumns(
        {"bin": explode_bins(low, high), "secret_part": ~is_secret}
    )
    paired = weak_candidates.join(bin_bounds, join_keys).filter(
        (col("first_start") <= high) & (col("last_end") >= low)
    )
    return paired.select(*candidates.columns)


def _collect_spans(candidates: DataFrame, max_distance: int) -> DataFrame:
    """Collect the reported ``spans`` per text, dropping weak spans whose offsets duplicate an earlier detector's."""
    reported = (
        candidates.filter("strong")
        .unionByName(_find_paired_candidates(candidates, max_distance))
        .repartition(_TEXT_KEY)
    )
    is_first_detector = col("detector") == F.min("detector").over(
        Window.partitionBy(_TEXT_KEY, "start", "end")
    )
    span = struct(
        "kind",
        "role",
        "strong",
        "start",
        "end",
        "byte_start",
        "byte_end",
        "match_start",
    ).alias("span")
    sorted_spans = sort_array(collect_set(struct("start", "detector", span)))
    deduplicated = reported.withColumn(
        "shown", col("strong") | is_first_detector
    ).filter("shown")
    return deduplicated.groupBy(_TEXT_KEY).agg(sorted_spans["span"].alias("spans"))


def scan_secrets(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    detectors: Sequence[Detector] = DETECTORS,
    max_distance: int = MAX_PAIR_DISTANCE,
) -> DataFrame:
    """Add a ``secrets`` column with the spans found in the full text, sorted by start and then by detector order.

    Each span has a ``kind``, a ``role``, a ``strong`` flag, zero-based code point offsets ``start`` and ``end``
    (exclusive), and UTF-8 byte offsets ``byte_start`` and ``byte_end``. These cover only the value. The full match,
    such as an assignment including its name, begins at code point ``match_start``. Null and empty texts have no spans.
    ``key`` is only used to distribute the work: rows with duplicate or null keys each get the spans of their own text.
    Empty input returns an empty DataFrame, and an existing ``secrets`` column is replaced.
    """
    if max_distance < 1 or not detectors:
        raise ValueError("need a detector and a reach of at least 1")
    packed = pack_columns(
        docs, text=coalesce_empty(text), text_key=struct(xxhash64(key), xxhash64(text))
    )
    needs_scan = _may_contain_secret(detectors)
    docs_to_scan = materialize(packed.filter(needs_scan))
    spans = _collect_spans(
        materialize(_find_candidates(docs_to_scan, detectors)), max_distance
    )
    scanned = lookup_join(docs_to_scan, spans, _TEXT_KEY, "left").unionByName(
        packed.filter(~needs_scan), allowMissingColumns=True
    )
    return unpack_columns(
        scanned, secrets=coalesce("spans", array().cast(f"array<{_SPAN_SCHEMA}>"))
    )


def redact_secrets(
    text: str = "text", secrets: str = "secrets", placeholder: str = "[SECRET]"
) -> Column:
    """Replace the spans found by ``scan_secrets`` with ``placeholder``, merging overlapping or adjacent spans.

    All other text is unchanged, and nulls are preserved.
    """
    spans = col(secrets)
    # With starts and ends sorted independently, unredacted text lies wherever an end precedes the next start.
    ends = array_prepend(sort_array(spans["byte_end"]), lit(0).cast("long"))
    starts = array_append(spans["byte_start"], octet_length(text).cast("long"))
    gaps = F.filter(
        arrays_zip(ends.alias("low"), starts.alias("high")).cast(
            "array<struct<low:int,high:int>>"
        ),
        lambda gap, index: (gap["low"] < gap["high"])
        | (index == 0)
        | (index == size(spans)),
    )

    def extract_gaps(text_bytes: Column) -> Column:
        return transform(
            gaps,
            lambda gap: text_bytes.substr(
                gap["low"] + 1, gap["high"] - gap["low"]
            ).cast("string"),
        )

    unredacted_parts = evaluate_once(col(text).cast("binary"), extract_gaps)
    return when(size(spans) > 0, array_join(unredacted_parts, placeholder)).otherwise(
        col(text)
    )
