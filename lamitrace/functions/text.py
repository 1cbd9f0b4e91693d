"""Column expressions for keys and descriptions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of keys: the Unicode white space characters
# (tab, line feed, vertical tab, form feed, carriage return, the four information
# separators, space, next line, no-break space, ogham space, the en quad to hair
# space range, line and paragraph separators, narrow no-break space, medium
# mathematical space and ideographic space).
WHITESPACE = (
    "\t\n\u000b\u000c\r\u001c\u001d\u001e\u001f \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

ORDER_KEY_WIDTH = 12


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove white space at both ends; null stays null."""
    return F.btrim(col(c), F.lit(WHITESPACE))


def pad_order(c: Column | str) -> Column:
    """Order key: null counts as blank, strip, left-pad with '0' to 12, never cut."""
    s = strip_ws(F.coalesce(col(c), F.lit("")))
    return F.when(F.length(s) >= ORDER_KEY_WIDTH, s).otherwise(F.lpad(s, ORDER_KEY_WIDTH, "0"))


def pad_order_literal(value: str | None) -> str:
    """The same padding for a key typed by a user."""
    s = (value or "").strip()
    return s if len(s) >= ORDER_KEY_WIDTH else s.rjust(ORDER_KEY_WIDTH, "0")


def contains_ci(c: Column | str, text: str) -> Column:
    """Description contains ``text`` in any letter case; null is false."""
    return F.coalesce(F.lower(col(c)).contains(text.lower()), F.lit(False))


def canonical_product_key(c: Column | str) -> Column:
    """Product key as the integer it spells, without leading zeros.

    Text that is not an optional sign followed by digits (after stripping) has no
    key and gives null, so blank, 'None' and other junk never join.
    """
    s = strip_ws(col(c))
    digits = F.regexp_replace(F.regexp_replace(s, r"^[+-]", ""), r"^0+(?=[0-9])", "")
    negative = s.startswith("-") & (digits != F.lit("0"))
    key = F.when(negative, F.concat(F.lit("-"), digits)).otherwise(digits)
    return F.when(s.rlike(r"^[+-]?[0-9]+\z"), key)


def is_blank(c: Column | str) -> Column:
    """Null or only white space."""
    return F.coalesce(strip_ws(col(c)) == F.lit(""), F.lit(True))
