"""Column expressions that read numbers and dates written as ERP text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lamitrace.functions.text import col, strip_ws

# An optional sign, digits and at most one decimal point.
_DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"


def parse_erp_number(c: Column | str) -> Column:
    """Signed number from text such as '1,234.50-'.

    Strip white space, note a trailing '-', drop all trailing '-', delete every
    comma (commas are always thousands separators, so '1.234,56' reads 1.23456),
    read the rest as a decimal number or give null, and negate when the text
    ended in '-'. The result is a double.
    """
    s = strip_ws(col(c))
    body = F.replace(F.rtrim(s, F.lit("-")), F.lit(","), F.lit(""))
    value = F.when(body.rlike(_DECIMAL_TEXT), body.cast("double"))
    return F.when(s.endswith("-"), -value).otherwise(value)


def parse_entry_date(c: Column | str) -> Column:
    """Date from 'yyyyMMdd' text: exactly 8 digits forming a real day, else null."""
    c = col(c)
    return F.when(c.rlike(r"^[0-9]{8}\z"), F.try_to_date(c, "yyyyMMdd"))


def abs_sum(c: Column | str) -> Column:
    """Sum of absolute values, nulls ignored, 0 when there are none."""
    return F.coalesce(F.sum(F.abs(col(c))), F.lit(0.0))


def exact_abs_sum_parts(c: Column | str) -> tuple[Column, Column]:
    """The two sums that make up exact_abs_sum: (decimal, double). Both can be stored and summed further."""
    value = F.abs(col(c))
    exact = value.try_cast("decimal(28,10)")
    fits = F.coalesce(exact.cast("double") == value, F.lit(False))
    return F.coalesce(F.sum(F.when(fits, exact)), F.lit(0)), F.coalesce(F.sum(F.when(~fits, value)), F.lit(0.0))


def exact_abs_sum(c: Column | str) -> Column:
    """Like abs_sum, but equal values always give an equal sum, in whatever order rows arrive.

    Rankings need that: sums of doubles differ in their last digit, which would decide between
    groups with equal totals. Values with up to 10 decimals are added as decimals, the
    rare others as doubles.
    """
    exact, rest = exact_abs_sum_parts(c)
    return exact.cast("double") + rest
