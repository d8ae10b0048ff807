"""Sums that are independent of partitioning, and display formatting for currency and counts.

Floating-point addition is order-dependent, and the error is enough to swap two tied rows in a
ranking. Decimals avoid that, but are slow, can overflow, and round values to their scale.
These sums split each value into whole hundredths, which doubles add exactly up to 90 trillion
rupees, and a remainder, which is zero for any typical price or quantity.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

CURRENCY_SIGN = "₹"

_MAX_EXACT_AMOUNT = 2**53 // 100


def _build_partial_sums_sql(value: str, where: str | None) -> tuple[str, str]:
    hundredths = f"IF(abs({value}) > {_MAX_EXACT_AMOUNT}, 0, rint({value} * 100))"
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return (
        f"sum({hundredths}){filter_clause}",
        f"sum({value} - {hundredths} / 100){filter_clause}",
    )


def exact_sum(value: str) -> Column:
    """Return the sum of the non-null values, or null if there are none."""
    hundredths, remainder = _build_partial_sums_sql(value, None)
    return F.expr(f"{hundredths} / 100 + {remainder}")


def exact_total(value: str, where: str | None = None) -> Column:
    """Sum the rows matching the SQL predicate ``where``, treating nulls as 0. The result is never null."""
    hundredths, remainder = _build_partial_sums_sql(value, where)
    return F.expr(f"coalesce({hundredths} / 100 + {remainder}, 0)")


def exact_mean(value: str) -> Column:
    """Return the mean of the non-null values. Groups with mathematically equal means get the same double."""
    hundredths, remainder = _build_partial_sums_sql(value, None)
    return F.expr(
        f"try_divide({hundredths}, count({value}) * 100D) + try_divide({remainder}, count({value}))"
    )


def round_to_cents(amount: Column | str) -> Column:
    """Round to two decimal places, the precision used to compare amounts in rankings."""
    return F.round(amount, 2)


def format_count(number: Column) -> Column:
    """Truncate a number to an integer and format it with thousands separators, e.g. ``1,234``."""
    return F.format_number(number - number % 1, 0)


def format_whole_currency(amount: Column) -> Column:
    """Format an amount as whole rupees using half-even rounding, e.g. ``₹1,234``."""
    return F.concat(
        F.lit(CURRENCY_SIGN), F.format_number(F.bround(round_to_cents(amount), 0), 0)
    )


def format_currency(amount: Column) -> Column:
    """Format an amount with two decimal places, e.g. ``₹1234.50``. Nulls are preserved."""
    return F.when(amount.isNotNull(), F.format_string(f"{CURRENCY_SIGN}%.2f", amount))
