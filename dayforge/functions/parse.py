"""Parsers for the microblog export's raw string fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dayforge.functions.text import strip_ws
from dayforge.functions.time import ascii_digits

# A plain decimal number: optional sign, digits with an optional fraction (or a point
# and digits), optional exponent. No underscores, no 'inf', no hex.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_NULL_WORDS = ("", "null", "NaN", "nan")


def parse_flag(col: Column) -> Column:
    """True only for text that trims and lower-cases to 'true'; other text is false; null stays null."""
    return F.when(col.isNull(), F.lit(None).cast("boolean")).otherwise(F.lower(strip_ws(col)) == "true")


def parse_count(col: Column) -> Column:
    """A follower count: trimmed decimal text truncated toward zero to a 64-bit integer.

    Null, '', 'null', 'NaN', 'nan', junk, infinity and values outside the 64-bit range give null.
    The digits are cut at the decimal point as written, never rounded or read through a float.
    """
    text = ascii_digits(strip_ws(col))
    part = lambda pattern: F.regexp_extract(text, pattern, 1)
    whole, fraction, exponent = part(r"^[+-]?([0-9]*)"), part(r"\.([0-9]*)"), part(r"[eE]([+-]?[0-9]+)$")
    far = F.when(exponent.startswith("-"), F.lit(-(1 << 40))).otherwise(F.lit(1 << 40))
    moved = F.when(exponent == "", F.lit(0)).otherwise(F.coalesce(exponent.try_cast("bigint"), far))
    digits = F.concat(whole, fraction)
    leading = F.length(F.regexp_extract(digits, "^(0*)", 1))
    # Digits before the decimal point, once the exponent has moved it and leading zeros are gone.
    before = F.length(whole) + moved - leading
    kept = F.when((leading == F.length(digits)) | (before <= 0), F.lit("0")).when(
        before <= 19, F.rpad(F.substring(digits, leading + 1, F.lit(19)), before.cast("int"), F.lit("0"))
    )
    number = F.concat(part(r"^(-?)"), kept).try_cast("bigint")
    ok = text.rlike(_DECIMAL) & ~text.isin(*_NULL_WORDS)
    return F.when(col.isNotNull() & ok, number).otherwise(F.lit(None).cast("bigint"))


def classify_retweet(col: Column) -> Column:
    """'retweet' only for the exact text 'True'; everything else, null included, is 'tweet'."""
    return F.when(F.coalesce(col == "True", F.lit(False)), F.lit("retweet")).otherwise(F.lit("tweet"))
