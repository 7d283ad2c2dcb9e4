"""Column expressions for text: trimming, id checks, URL encoding and reference rewriting.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the tracker data uses it: space, tab, line feed, carriage return, form feed, vertical tab.
WS = "[ \\t\\n\\r\\f\\u000B]"


def strip_ws(col: Column) -> Column:
    """Remove surrounding white space (not only spaces, unlike ``trim``)."""
    return F.regexp_replace(col, f"^{WS}+|{WS}+\\z", "")


def is_digits(col: Column, max_len: int | None = 18) -> Column:
    """True when ``col`` is 1..max_len ASCII digits (any length when ``max_len`` is None)."""
    rep = "+" if max_len is None else f"{{1,{max_len}}}"
    return F.coalesce(col.rlike(f"^[0-9]{rep}\\z"), F.lit(False))


def digits_to_long(col: Column) -> Column:
    """``col`` as BIGINT when it is 1..18 ASCII digits, else null."""
    return F.when(is_digits(col), col.cast("bigint"))


def whole_number(col: Column) -> Column:
    """ASCII digits of any length as BIGINT, leading zeros or not; null if it is not digits only
    or too large a number."""
    return F.when(is_digits(col, None), decimal_text(col).try_cast("bigint"))


def trimmed_id(col: Column) -> Column:
    """An id written as text, padded or not: the number, or null when it is not 1..18 digits."""
    return digits_to_long(strip_ws(col))


def decimal_text(col: Column) -> Column:
    """A string of ASCII digits written as a decimal number: leading zeros dropped, '0' kept."""
    return F.regexp_replace(col, "^0+(?=[0-9])", "")


def nz(col: Column) -> Column:
    """Null as empty text."""
    return F.coalesce(col.cast("string"), F.lit(""))


def after_last_slash(col: Column) -> Column:
    """The text after the last '/' ('' when it ends with '/'; the whole text when there is none)."""
    return F.substring_index(col, "/", -1)


def percent_encode(col: Column) -> Column:
    """Percent-encode UTF-8 text, keeping only A-Z a-z 0-9 - . _ ~ (a space becomes %20).

    ``url_encode`` is the form encoder: it writes a space as '+', leaves '*' and encodes '~'.
    A literal '+' is always encoded as %2B, so every '+' left in its output is a space.
    """
    enc = F.url_encode(col)
    enc = F.replace(enc, F.lit("+"), F.lit("%20"))
    enc = F.replace(enc, F.lit("*"), F.lit("%2A"))
    return F.replace(enc, F.lit("%7E"), F.lit("~"))


def rewrite_bug_refs(col: Column, mark: str = "") -> Column:
    """'bug 12' -> 'bug #12': the letters b, u, g in any case, white space, then digits. ``mark``
    is put on both sides of the digits, for a later step that looks them up.

    There is no word boundary, and the white space (line breaks too) collapses to one space.
    The result contains no match any more, so applying it twice equals applying it once.
    """
    return F.regexp_replace(col, f"([bB][uU][gG]){WS}+([0-9]+)", f"$1 #{mark}$2{mark}")


def mark_hash_numbers(col: Column, mark: str) -> Column:
    """``mark`` on both sides of the digits after every '#'."""
    return F.regexp_replace(col, "#([0-9]+)", f"#{mark}$1{mark}")


def hash_tokens(col: Column) -> Column:
    """Every '#' followed by a maximal run of ASCII digits, as the digit text, in message order."""
    return F.regexp_extract_all(col, F.lit("#([0-9]+)"), 1)


def not_one(col: Column) -> Column:
    """A 0/1 flag that is not 1; null counts as not 1."""
    return ~F.coalesce(col == 1, F.lit(False))


def not_one_text(col: Column) -> Column:
    """A '0'/'1' text flag that is not '1'; null counts as not '1'."""
    return ~F.coalesce(col == "1", F.lit(False))
