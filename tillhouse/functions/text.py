"""Text cleaning and normalization."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    nullif,
    pandas_udf,
    regexp_replace,
    rtrim,
    trim,
)


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text and strip accents and trailing spaces.

    Spark has no built-in Unicode decomposition, so that step uses a pandas UDF. Deduplicate the input values first.
    """
    decompose_udf = pandas_udf(
        lambda series: series.map(
            lambda value: unicodedata.normalize("NFD", value), na_action="ignore"
        ),
        "string",
    )
    return rtrim(regexp_replace(decompose_udf(lower(text)), r"\p{M}", ""))
