"""Secret scanning with built-in column functions only: known forms, and random-looking strings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Forms that are always reported: pattern, the group whose length counts, and its least length.
KNOWN_FORMS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
KINDS = [*KNOWN_FORMS, "random"]

# Cheap patterns without which a text has no match that is long enough.
QUICK_LOOK = {
    "assign": r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]""",
    "access": r"AKIA[A-Z0-9]{14}",
    "hex": r"[0-9a-f]{16}",
}
SPANS = "array<struct<start:int,order:int,end:int,kind:string>>"

# Positions are added up in blocks of so many matches.
BLOCK = 256
CANDIDATE_CHARS = 20
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
# Least entropy, in bits a character, of a window of random text in each character class.
CLASS_BITS = (("^[0-9a-fA-F]+$", 3.0), ("^[A-Z0-9]+$|^[a-z0-9]+$", 3.5), ("", 3.7))
# Strings that look random by their letters but are no secrets: plain words, numbers with separators,
# paths of words, identifiers in words, and stand-ins from manuals.
ALLOWED = (
    r"^[A-Za-z=-]+$",
    r"^[0-9+/_=-]+$",
    r"^[a-z]*([/_-][a-z]*)*[0-9]{0,4}$",
    r"^[A-Z]?[a-z]+([A-Z][a-z]+)*[0-9]{0,4}$",
    r"(?i)example|placeholder|changeme|x{6}|abcdefgh|12345678",
)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _running_sums(lengths: Column) -> Column:
    """0 and the sums of the first, the first two, ... lengths. Every step copies the array."""
    return F.aggregate(lengths, F.array(F.lit(0)), lambda done, n: F.concat(done, F.array(F.element_at(done, -1) + n)))


def _ends(lengths: Column) -> Column:
    """The sum of the lengths up to each one, added up in blocks, so that no long array is copied at every step."""

    def placed(lengths: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(lengths), F.lit(1)), F.lit(BLOCK))
        blocks = F.transform(starts, lambda at: _running_sums(F.slice(lengths, at, F.lit(BLOCK))))
        return _with(blocks, joined)

    def joined(blocks: Column) -> Column:
        before = _running_sums(F.transform(blocks, lambda b: F.element_at(b, -1)))
        return F.flatten(F.zip_with(blocks, F.slice(before, F.lit(1), F.size(blocks)), shifted))

    def shifted(block: Column, before: Column) -> Column:
        return F.transform(F.slice(block, 2, BLOCK), lambda end: end + before)

    return _with(lengths, placed)


def _matches(text: Column, pattern: str, group: int, least: int, long_enough: str) -> Column:
    """All matches as (start, end, value), in code points; ``long_enough`` spots texts that may have one.

    The pieces between matches and the matches themselves alternate, so running sums of their lengths
    give the positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    # The last piece has no match after it.
    lengths = F.zip_with(F.split(text, pattern, -1), found, lambda gap, m: F.char_length(gap) + F.char_length(m))
    spans = F.zip_with(
        F.arrays_zip(found.alias("value"), counted.alias("counted")),
        _ends(F.filter(lengths, lambda n: n.isNotNull())),
        lambda m, end: F.struct((end - F.char_length(m["value"])).alias("start"), end.alias("end"), m["value"].alias("value"), F.char_length(m["counted"]).alias("n")),
    )
    return F.when(text.rlike(long_enough), F.filter(spans, lambda s: s["n"] >= least))


def _window_bits(value: Column, window: int) -> Column:
    """Highest entropy of any ``window`` characters in a row, in bits a character.

    The counts c of all characters are kept while the window slides, and so is the sum of c * log2(c): only
    the counts of the character that enters and of the one that leaves change.
    """

    def term(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(F.lit(0.0))

    def slide(state: Column, step: Column) -> Column:
        enters, leaves = step["enters"], step["leaves"]
        had = F.coalesce(F.get(state["counts"], leaves), F.lit(0))
        seen = F.get(state["counts"], enters) - F.when(enters == leaves, 1).otherwise(0)
        total = state["total"] - term(had) + term(had - 1) - term(seen) + term(seen + 1)
        counts = F.transform(state["counts"], lambda n, i: n + F.when(i == enters, 1).otherwise(0) - F.when(i == leaves, 1).otherwise(0))
        least = F.when(step["full"], F.least(state["least"], total)).otherwise(state["least"])
        return F.struct(counts.alias("counts"), total.alias("total"), least.alias("least"))

    def slid(places: Column) -> Column:
        steps = F.transform(
            places, lambda at, i: F.struct(at.alias("enters"), F.when(i >= window, F.get(places, i - window)).alias("leaves"), (i >= window - 1).alias("full"))
        )
        start = F.struct(F.array_repeat(F.lit(0), F.array_max(places) + 1).alias("counts"), F.lit(0.0).alias("total"), F.lit(float("inf")).alias("least"))
        return F.aggregate(steps, start, slide, lambda s: F.log2(F.lit(float(window))) - s["least"] / window)

    def numbered(chars: Column) -> Column:
        return _with(F.array_distinct(chars), lambda known: F.transform(chars, lambda c: (F.array_position(known, c) - 1).cast("int")))

    return _with(_with(F.split(value, ""), numbered), slid)


def _looks_random(value: Column) -> Column:
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | value.rlike(pattern)
    least = F.lit(None)
    for pattern, bits in reversed(CLASS_BITS):
        least = F.when(value.rlike(pattern), F.lit(bits)).otherwise(least)
    return F.when(allowed, F.lit(False)).otherwise(_window_bits(value, CANDIDATE_CHARS) >= least)


def scan_secrets(docs: DataFrame, name: str = "secrets") -> DataFrame:
    """Find secrets in whole texts; adds the column ``name``, an array of (start, order, end, kind) in text order.

    Positions are code points, ends exclusive. The forms in ``KNOWN_FORMS`` are always reported, each
    found leftmost and without overlap within its kind. Other long strings of letters, digits and
    ``+/_=-`` are reported as ``random`` if some window of them is as mixed as random text of their
    character class, they are not on the allow list, and no known form overlaps them. A null or empty
    text has none. All columns stay; an existing column ``name`` is replaced.
    """
    text, none = F.col("text"), F.array().cast(SPANS)
    spans = {kind: F.coalesce(_placed(_matches(text, *form, QUICK_LOOK[kind]), kind), none) for kind, form in KNOWN_FORMS.items()}

    def free(assigned: Column) -> Column:
        """Long strings that no known form overlaps. Those with a key or a hash in them show it."""
        long_strings = _matches(text, CANDIDATE, 0, CANDIDATE_CHARS, CANDIDATE)
        own_form = lambda value: value.rlike(QUICK_LOOK["access"]) | value.rlike(QUICK_LOOK["hex"])
        within = lambda s: F.exists(assigned, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
        return F.coalesce(_placed(F.filter(long_strings, lambda s: ~own_form(s["value"]) & ~within(s) & _looks_random(s["value"])), "random"), none)

    found = _with(spans["assign"], lambda assigned: F.array_sort(F.concat(assigned, spans["access"], spans["hex"], free(assigned))))
    return docs.withColumn(name, found)


def _placed(spans: Column, kind: str) -> Column:
    order = F.lit(KINDS.index(kind))
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), order.alias("order"), s["end"].alias("end"), F.lit(kind).alias("kind")))


def redacted(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """``text`` with every stretch covered by ``secrets`` (from ``scan_secrets``) replaced by ``mark``."""

    def join(done: Column, s: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        grown = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"))))
        return F.when(F.coalesce(last["end"], F.lit(-1)) > s["start"], grown).otherwise(
            F.concat(done, F.array(F.struct(s["start"].alias("start"), s["end"].alias("end"))))
        )

    apart = F.aggregate(secrets, F.array().cast("array<struct<start:int,end:int>>"), join)
    starts = F.concat(F.array(F.lit(0)), F.transform(apart, lambda s: s["end"]))
    ends = F.concat(F.transform(apart, lambda s: s["start"]), F.array(F.char_length(text)))
    pieces = F.zip_with(starts, ends, lambda a, b: F.substring(text, a + 1, b - a))
    return F.when(F.size(secrets) > 0, F.array_join(pieces, mark)).otherwise(text)
