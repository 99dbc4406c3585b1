"""Format-preserving pseudonyms for personal data: equal values stay equal, none can be read."""

from __future__ import annotations

import calendar
import datetime
import hashlib
import ipaddress
import math
import re
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 10
# Longest stretch of an e-mail name that is permuted as one number.
NAME_PIECE = 64
KINDS = ("email", "address", "card", "phone", "date")
# What may stand between two digits of an international number.
_GAP = r"(?:[ .-]?\(|\)[ .-]?|[ ./-])?"
# A date or network address after a space is not part of the number before it.
_NEXT_VALUE = r"(?! (?:\d{4}-\d{2}-\d{2}|\d{1,2}[./]\d{1,2}[./]\d{4}|\d{1,3}(?:\.\d{1,3}){3}))"
_FOUND = re.compile(
    r"(?P<email>(?<![\w.+-])[\w.+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})"
    r"|(?P<address>(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d))"
    r"|(?P<date>(?<![\w./-])(?:\d{4}-\d{2}-\d{2}(?=[Tt]\d{2})|(?:\d{4}-\d{2}-\d{2}|\d{1,2}[./]\d{1,2}[./]\d{4})(?![\w]|[./-]\d)))"
    r"|(?P<card>(?<![\w.])(?:\d{13,19}|\d{4}(?P<gap>[ -])\d{4}(?P=gap)\d{4}(?P=gap)\d{1,7}|\d{4}[ -]\d{6}[ -]\d{5})(?![\w]|\.\d))"
    rf"|(?P<phone>(?<![\w.])(?:\+[17](?:{_GAP}\d){{10}}|\+\d(?:{_GAP}\d){{7}}(?:{_NEXT_VALUE}{_GAP}\d){{0,7}}"
    r"|(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]?\d{3,4})(?![\w]|\.\d))",
    re.ASCII,
)
# Country codes have one digit (1 and 7), two digits (these) or three.
_COUNTRY = re.compile(r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}|)", re.ASCII)
_FIRST_DAY = datetime.date(1900, 1, 1).toordinal()
_DAYS = datetime.date(2100, 1, 1).toordinal() - _FIRST_DAY


class Feistel:
    """Keyed permutations of the numbers below any given size."""

    def __init__(self, key: bytes):
        self.key = key

    def permute(self, value: int, size: int, format_name: str) -> int:
        """Map ``value`` to another number below ``size``; the map is one-to-one for each format.

        The number is written as two digits in base a, with a * a >= size. Every round adds a keyed
        function of one digit to the other. Results not below ``size`` are permuted again.
        """
        base = math.isqrt(max(size, 2) - 1) + 1
        while True:
            left, right = divmod(value, base)
            for turn in range(ROUNDS):
                said = hashlib.blake2b(f"{format_name}:{size}:{turn}:{right}".encode(), key=self.key, digest_size=16).digest()
                left, right = right, (left + int.from_bytes(said)) % base
            value = left * base + right
            if value < size:
                return value

    def digits(self, digits: str, format_name: str) -> str:
        return str(self.permute(int(digits), 10 ** len(digits), format_name)).zfill(len(digits)) if digits else ""


def luhn_digit(payload: str) -> str:
    """The check digit that completes ``payload``."""
    total = sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(payload)))
    return str(-total % 10)


def _refilled(shape: str, digits: str) -> str:
    left = iter(digits)
    return re.sub(r"\d", lambda _: next(left), shape, flags=re.ASCII)


def _email(value: str, cipher: Feistel) -> str | None:
    """Letters stay letters and digits digits before the @; the host stays, as it names no person.

    Names over ``NAME_PIECE`` characters are permuted piece by piece, each in a way of its own for all that
    comes before it, so different names still never meet.
    """
    name, host = value.split("@")
    if not re.search("[A-Za-z0-9]", name):
        return None
    pieces = [name[i : i + NAME_PIECE] for i in range(0, len(name), NAME_PIECE)]
    before, fresh = hashlib.blake2b(key=cipher.key), []
    for piece in pieces:
        fresh.append(_name(piece, f"{host.lower()}{before.hexdigest() if fresh else ''}", cipher))
        before.update(piece.lower().encode())
    return f"{''.join(fresh)}@{host}"


def _name(name: str, place: str, cipher: Feistel) -> str:
    letters = re.sub(r"[^a-z]", "", name.lower())
    number = sum((ord(c) - 97) * 26**i for i, c in enumerate(letters))
    digits = re.sub(r"\D", "", name, flags=re.ASCII)
    shape = re.sub("[A-Za-z]", "a", re.sub(r"\d", "0", name, flags=re.ASCII))
    size = 26 ** len(letters) * 10 ** len(digits)
    new = cipher.permute(number * 10 ** len(digits) + int(digits or 0), size, f"email:{shape}@{place}") if size > 1 else 0
    number, rest = divmod(new, 10 ** len(digits))
    fresh, numerals = [], iter(str(rest).zfill(len(digits)))
    for c in name:
        if c.isascii() and c.isalpha():
            number, place_of_letter = divmod(number, 26)
            fresh.append(chr((65 if c.isupper() else 97) + place_of_letter))
        else:
            fresh.append(next(numerals) if c.isascii() and c.isdigit() else c)
    return "".join(fresh)


def _address(value: str, cipher: Feistel) -> str | None:
    parts = [int(p) for p in value.split(".")]
    if max(parts) > 255:
        return None
    return str(ipaddress.IPv4Address(cipher.permute(int.from_bytes(bytes(parts)), 1 << 32, "address")))


def _card(value: str, cipher: Feistel) -> str | None:
    digits = re.sub(r"\D", "", value)
    if luhn_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
        return None
    payload = cipher.digits(digits[:-1], "card")
    return _refilled(value, payload + luhn_digit(payload))


def _phone(value: str, cipher: Feistel) -> str | None:
    """The country code stays; the rest is permuted whatever its punctuation."""
    country = _COUNTRY.match(value)
    kept = country.group() if country else ""
    digits = re.sub(r"\D", "", value[len(kept) :])
    return kept + _refilled(value[len(kept) :], cipher.digits(digits, "phone")) if country or 9 <= len(digits) <= 12 else None


def _date(value: str, cipher: Feistel) -> str | None:
    """Dates from 1900 to 2099 are permuted as days; day comes before month unless that is impossible."""
    numbers = [int(n) for n in re.split(r"\D", value)]
    year_first = len(value.split("-")[0]) == 4
    year, month, day = numbers if year_first else reversed(numbers)
    month_first = not year_first and month > 12
    month, day = (day, month) if month_first else (month, day)
    if not (1900 <= year < 2100 and 1 <= month <= 12 and 1 <= day <= calendar.monthrange(year, month)[1]):
        return None
    new = datetime.date.fromordinal(_FIRST_DAY + cipher.permute(datetime.date(year, month, day).toordinal() - _FIRST_DAY, _DAYS, "date"))
    if year_first:
        return new.isoformat()
    first, second = (new.month, new.day) if month_first else (new.day, new.month)
    separator = "/" if "/" in value else "."
    return f"{first:02d}{separator}{second:02d}{separator}{new.year}"


_RULES = {"email": _email, "address": _address, "card": _card, "phone": _phone, "date": _date}


def pseudonymised(text: str | None, cipher: Feistel) -> tuple[str | None, Counter]:
    """``text`` with each valid value replaced, and how many of each kind were."""
    counts: Counter = Counter()

    def replace(match: re.Match) -> str:
        kind = next(k for k in KINDS if match[k])
        new = _RULES[kind](match.group(), cipher)
        counts[kind] += new is not None
        return match.group() if new is None else new

    return (text if text is None else _FOUND.sub(replace, text)), counts


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace e-mail names, network addresses, card and phone numbers and dates by pseudonyms.

    Only valid values are touched: card numbers that pass their check digit, addresses with parts up to
    255, dates of the calendar, also before a time. Phone numbers have 8 to 15 digits after a plus sign,
    grouped in any way or not at all, or 9 to 12 digits in groups. The same value becomes the same pseudonym in every document, so records
    stay linked, and different values of a format never collide; without ``key`` (1 to 64 bytes) nothing
    leads back. Returns all columns with the new ``text`` and one count ``n_<kind>`` for each of
    ``KINDS``, which replace columns of these names. A null text stays null with counts of 0.
    """

    @F.pandas_udf(f"text string, {', '.join(f'n_{kind} long' for kind in KINDS)}")
    def replaced(texts: pd.Series) -> pd.DataFrame:
        cipher = Feistel(key)
        rows = [pseudonymised(t, cipher) for t in texts]
        return pd.DataFrame([(t, *(n[kind] for kind in KINDS)) for t, n in rows], columns=["text", *(f"n_{kind}" for kind in KINDS)])

    names = ["text", *(f"n_{kind}" for kind in KINDS)]
    return docs.withColumn("_new", replaced("text")).withColumns({n: F.col(f"_new.{n}") for n in names}).drop("_new")
