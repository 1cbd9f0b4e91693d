"""Aggregate expressions that render groups of values as text lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lamitrace.functions.text import col


def sorted_distinct_text(c: Column | str, sep: str) -> Column:
    """Distinct non-null values, sorted in code-point order, joined; '' when none."""
    return F.array_join(F.array_sort(F.collect_set(col(c))), sep)


def sorted_text_keep_duplicates(c: Column | str, sep: str) -> Column:
    """Non-null values with duplicates kept, sorted, joined; '' when none."""
    return F.array_join(F.array_sort(F.collect_list(col(c))), sep)


def _shortest_text(value: Column) -> Column:
    """A double as text with the fewest digits that read back the same.

    Java 17 sometimes writes a digit or two too many. Then the numbers of 15, 16 and 17 digits
    next to the value, the nearer one first, are read back until one is equal.
    """
    text = value.cast("string")
    digits = F.length(F.regexp_replace(F.substring_index(text, "E", 1), r"[-.]|^-?0\.0*", ""))
    precise = F.format_string("%.16e", F.abs(value))
    all_digits, power = F.replace(F.substring_index(precise, "e", 1), F.lit("."), F.lit("")), F.substring_index(precise, "e", -1).try_cast("int")
    fewest = F.when(digits <= 15, text)
    for n in (15, 16, 17):
        lower, up = F.substring(all_digits, 1, n).try_cast("bigint"), F.when(F.substring(all_digits, n + 1, 1) >= "5", 1).otherwise(0)
        for near in (lower + up, lower + 1 - up):
            found = near.cast("string")
            tried = F.concat(F.when(value < 0, "-").otherwise(""), F.substring(found, 1, 1), F.lit("."), F.substr(found, F.lit(2)),
                             F.lit("E"), (power + F.length(found) - n).cast("string"))
            fewest = fewest.when(tried.try_cast("double") == value, tried)
    return fewest.otherwise(text)


def number_text(c: Column | str) -> Column:
    """A double as plain decimal text: shortest digits that read back the same,
    no exponent, at least one digit after the point (10.0, 0.38)."""
    text = _shortest_text(col(c))
    sign = F.when(text.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    # Very small and very large numbers come as d.dddE-n: move the point by hand.
    digits = F.regexp_replace(F.regexp_replace(F.substring_index(text, "E", 1), "[-.]", ""), "(?<=.)0+$", "")
    power = F.substring_index(text, "E", -1).try_cast("int")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    whole = F.rpad(digits, F.greatest(power + 1, F.length(digits)), F.lit("0"))
    rest = F.substr(whole, power + 2)
    large = F.concat(F.substr(whole, F.lit(1), power + 1), F.lit("."), F.when(rest == "", F.lit("0")).otherwise(rest))
    return F.when(text.contains("E"), F.concat(sign, F.when(power < 0, small).otherwise(large))).otherwise(text)


def sorted_distinct_numbers_text(c: Column | str, sep: str) -> Column:
    """Distinct non-null numbers sorted numerically, each written by number_text."""
    values = F.array_sort(F.collect_set(col(c)))
    return F.array_join(F.transform(values, number_text), sep)
