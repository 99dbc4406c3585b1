"""Text columns: white-space trimming, HTML cleaning, content choice and post types."""

from __future__ import annotations

import json
from html import unescape
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space as Python's str.strip() sees it: every Unicode
# white-space character plus the separators U+001C..U+001F.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (``F.trim`` only removes spaces)."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


# A character reference: a number in decimal or hexadecimal digits, or a name.
_REFERENCE = r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[^\t\n\f <&#;]{1,32};?)"
# Names that also count without a semicolon, and as the beginning of a longer word.
_OPEN_NAMES = "^(?:" + "|".join(sorted((n for n in html5 if not n.endswith(";")), key=len, reverse=True)) + ")"


def _lookup(table: dict[str, str], key: Column) -> Column:
    """The value of ``key`` in a constant table, or null."""
    return F.try_element_at(F.from_json(F.lit(json.dumps(table)), "map<string,string>"), key)


def _numbered_character(reference: Column) -> Column:
    """The character with a number; a few numbers stand for others, for none, or for a replacement mark."""
    is_hex = reference.rlike("^&#[xX]")
    digits = F.regexp_extract(reference, "^&#[xX]?0*([0-9a-fA-F]*)", 1)
    number = F.when(is_hex, F.conv(F.right(digits, F.lit(7)), 16, 10)).otherwise(F.conv(F.right(digits, F.lit(7)), 10, 10))
    number = F.coalesce(number.cast("long"), F.lit(0))
    too_large = (F.length(digits) > 7) | (number > 0x10FFFF)
    # Numbers below 160 follow the table of an old encoding in part, so they are listed.
    low = {str(n): unescape(f"&#{n};") for n in range(160)}
    no_character = number.between(0xFDD0, 0xFDEF) | (number.bitwiseAND(0xFFFE) == 0xFFFE)
    return (
        F.when(too_large | number.between(0xD800, 0xDFFF), "\ufffd")
        .when(number < 160, _lookup(low, number.cast("string")))
        .when(no_character, "")
        .otherwise(F.decode(F.unhex(F.lpad(F.hex(number), 8, "0")), "UTF-32"))
    )


def _named_character(reference: Column) -> Column:
    names = {name: html5[name] for name in ("quot;", "amp;", "gt;", "lt;", "nbsp;")} | html5
    name = F.substr(reference, F.lit(2))
    start = F.regexp_extract(name, _OPEN_NAMES, 0)
    rest = F.substr(name, F.length(start) + 1)
    return F.coalesce(_lookup(names, name), F.when(start != "", F.concat(_lookup(names, start), rest)), reference)


def html_unescape(text: Column) -> Column:
    """Decode HTML character references as HTML5 does (named, legacy, numeric), each once."""
    decoded = F.transform(
        F.regexp_extract_all(text, F.lit(_REFERENCE), F.lit(0)),
        lambda r: F.when(r.startswith("&#"), _numbered_character(r)).otherwise(_named_character(r)),
    )
    # One piece more than there are references.
    joined = F.zip_with(F.split(text, _REFERENCE, -1), decoded, lambda piece, character: F.concat(piece, F.coalesce(character, F.lit(""))))
    return F.when(text.contains("&"), F.array_join(joined, "")).otherwise(text)


def clean_html(col: Column) -> Column:
    """Forum HTML body to plain text; null for null, empty, or text that cleans to nothing.

    Order matters: entities are decoded first, so decoded '<' and '>' also delimit tags;
    then every tag becomes one space, runs of U+0020 collapse, and the edges are trimmed.
    """
    decoded = html_unescape(col)
    no_tags = F.regexp_replace(decoded, r"<[^>]+>", " ")
    collapsed = F.regexp_replace(no_tags, " +", " ")
    stripped = strip_ws(collapsed)
    return F.when(col.isNull() | (col == ""), F.lit(None).cast("string")).otherwise(F.nullif(stripped, F.lit("")))


def pick_content_text(text: Column, title: Column, cleaned_text: Column | None = None) -> Column:
    """A non-empty body, cleaned (even if that gives null); else a non-empty raw title; else null."""
    cleaned = clean_html(text) if cleaned_text is None else cleaned_text
    return (
        F.when(text.isNotNull() & (text != ""), cleaned)
        .when(title.isNotNull() & (title != ""), title)
        .otherwise(F.lit(None).cast("string"))
    )


def classify_hn_type(item_type: Column, title: Column) -> Column:
    """'ask' for a story whose trimmed, lower-cased title starts with 'ask hn:'; null type is 'unknown'."""
    is_ask = (item_type == "story") & F.coalesce(F.lower(strip_ws(title)).startswith("ask hn:"), F.lit(False))
    return F.when(is_ask, F.lit("ask")).otherwise(F.coalesce(item_type, F.lit("unknown")))
