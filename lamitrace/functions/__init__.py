"""Column expressions shared by the operators."""

from lamitrace.functions.lists import (
    number_text,
    sorted_distinct_numbers_text,
    sorted_distinct_text,
    sorted_text_keep_duplicates,
)
from lamitrace.functions.numbers import abs_sum, exact_abs_sum, exact_abs_sum_parts, parse_entry_date, parse_erp_number
from lamitrace.functions.text import (
    canonical_product_key,
    contains_ci,
    is_blank,
    pad_order,
    pad_order_literal,
    strip_ws,
)

__all__ = [
    "abs_sum",
    "canonical_product_key",
    "contains_ci",
    "exact_abs_sum",
    "exact_abs_sum_parts",
    "is_blank",
    "number_text",
    "pad_order",
    "pad_order_literal",
    "parse_entry_date",
    "parse_erp_number",
    "sorted_distinct_numbers_text",
    "sorted_distinct_text",
    "sorted_text_keep_duplicates",
    "strip_ws",
]
