"""Plain-Python statements of the row rules, used to check the Spark columns by brute force."""

from __future__ import annotations

import re
from decimal import Decimal, InvalidOperation
from fractions import Fraction


_DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def parse_count(value):
    if value is None:
        return None
    text = value.strip()
    text = "".join(str(int(ch)) if ch.isdecimal() and not ch.isascii() else ch for ch in text)
    if text in ("", "null", "NaN", "nan") or not _DECIMAL.fullmatch(text):
        return None
    try:
        number = int(Decimal(text))
    except (InvalidOperation, ValueError, OverflowError):
        return None
    return number if -(2**63) <= number < 2**63 else None


def parse_flag(value):
    if value is None:
        return None
    return value.strip().lower() == "true"


def classify_retweet(value):
    return "retweet" if value == "True" else "tweet"


def dq_score(cells, columns, rows):
    if rows == 0:
        return 100.0
    exact = Fraction(100 * cells, columns * rows)
    scaled = exact * 100
    whole = scaled.numerator // scaled.denominator
    rest = scaled - whole
    if rest > Fraction(1, 2) or (rest == Fraction(1, 2) and whole % 2 == 1):
        whole += 1
    return whole / 100
