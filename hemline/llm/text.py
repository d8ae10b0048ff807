"""Column expressions for words and n-grams, and small constant tables, all evaluated in the JVM."""

import json
import string
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, so the result is independent of locale and Unicode version."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_words(text: Column | str, pattern: str = NON_WHITESPACE_PATTERN) -> Column:
    """Extract all matches of ``pattern`` from the lowercased text. Null text yields an empty array."""
    return F.regexp_extract_all(
        F.coalesce(ascii_lower(text), F.lit("")), F.lit(pattern), 0
    )


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace. Null text yields 0."""
    return F.coalesce(
        F.regexp_count(text, F.lit(NON_WHITESPACE_PATTERN)), F.lit(0)
    ).cast("long")


def ngrams(tokens: Column | str, n: Column | int) -> Column:
    """Return all n-grams of ``tokens`` as space-separated strings."""
    start_tokens = F.slice(tokens, 1, F.greatest(F.size(tokens) - n + 1, F.lit(0)))
    return F.transform(
        start_tokens, lambda _, start: F.array_join(F.slice(tokens, start + 1, n), " ")
    )


def create_constant_table(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows. ``schema`` has the form ``name: string, size: int``."""
    rows_array = F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(rows_array))
