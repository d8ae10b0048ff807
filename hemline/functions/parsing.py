"""Parse string columns from the sales feeds into typed values. Invalid values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent a missing value in a CSV export, in addition to the empty string.
NULL_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_DATE_PATTERN = r"^\d\d?+-\d\d?+-\d\d\z"
_NUMBER_PATTERN = r"^ *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"


def parse_date(text: str) -> Column:
    """Parse a month-day-year date, such as ``04-30-23`` or ``4-5-23``. Years 69 to 99 map to 19xx, the rest to 20xx.

    All warehouse dates therefore fall within a 100-year range. Several operators rely on this bound: a
    group has at most 36,525 rows at daily grain, and at most 1,200 at monthly grain.
    """
    year = f"substring({text}, -2)"
    ymd_expr = f"concat(IF({year} >= '69', '19', '20'), {year}, '-', substring_index({text}, '-', 2))"
    return F.expr(
        f"CASE WHEN {text} RLIKE r'{_DATE_PATTERN}' THEN try_cast({ymd_expr} AS date) END"
    )


def is_number(text: str) -> Column:
    """Check for a plain decimal number, preserving nulls. Unlike a cast, this rejects ``1d``, ``0x1p3`` and ``NaN``."""
    return F.expr(f"{text} RLIKE r'{_NUMBER_PATTERN}'")


def parse_number(text: str) -> Column:
    """Cast a string already validated by :func:`is_number` to double."""
    return F.expr(f"try_cast({text} AS double)")


def parse_flag(text: str) -> Column:
    """Parse ``true`` or ``false`` as a boolean, ignoring case."""
    return F.expr(
        f"CASE lower({text}) WHEN 'true' THEN true WHEN 'false' THEN false END"
    )


def without_null_tokens(text: str) -> Column:
    """Replace empty strings and spreadsheet missing-value tokens with null."""
    return F.expr(f"CASE WHEN `{text}` NOT IN {('', *NULL_TOKENS)} THEN `{text}` END")


def nan_to_null(value: str) -> Column:
    """Replace NaN with null, since Spark sorts and compares NaN as greater than any other number."""
    return F.expr(f"nanvl({value}, NULL)")
