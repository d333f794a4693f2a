"""Column expressions for the raw text feeds.

Everything here returns a ``Column`` built from native Spark expressions, so it
stays inside whole-stage code generation and runs on the executors.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six words that count as a price complaint, as the keyword job lists them.
PRICE_KEYWORDS: tuple[str, ...] = (
    "expensive",
    "costly",
    "high-priced",
    "pricey",
    "overpriced",
    "premium",
)

# Every character from U+0000 to U+0020: what a Java-style trim strips.
CONTROL_AND_SPACE = "".join(chr(i) for i in range(0x21))

# An optional sign and ASCII digits, nothing else (no padding, no fraction).
STRICT_INT_PATTERN = r"^[+-]?[0-9]+\z"
DIGITS_PATTERN = r"^[0-9]+\z"
# A printed number: sign, digits with optional fraction and exponent, or Infinity.
NUMBER_PATTERN = r"^[+-]?(Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pipe_fields(line: Column | str) -> Column:
    """Split at every run of ``|`` and drop empty pieces.

    A lone pipe inside a field splits it, and an empty field vanishes, so later
    fields shift; this is how the dump jobs read their input.
    """
    return F.regexp_extract_all(_col(line), F.lit("[^|]+"), 0)


def literal_fields(line: Column | str) -> Column:
    """Split at the exact three-pipe separator, keeping empty pieces."""
    return F.split(_col(line), r"\|\|\|", -1)


def field(tokens: Column | str, position: int) -> Column:
    """Zero-based field, null when the record is shorter."""
    return F.get(_col(tokens), position)


def java_trim(c: Column | str) -> Column:
    """Strip leading and trailing characters at or below U+0020."""
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


def remove_all(c: Column | str, pieces: Iterable[str]) -> Column:
    """Remove every occurrence of each piece, one piece after the other.

    The order matters: removing one piece can create an occurrence of another.
    """
    out = _col(c)
    for piece in pieces:
        out = F.replace(out, F.lit(piece), F.lit(""))
    return out


# Wrappers removed from product ids and titles, in this order.
PRODUCT_WRAPPERS = ("u'", "[[", "]]", "'")
# Removed from each comma piece of a printed category list, in this order,
# followed by a second pass that also drops tabs.
CATEGORY_WRAPPERS = ("u'", "'", "[[", "]]")
CATEGORY_SECOND_PASS = ("[[", "\t", "]]")
# Removed from ids and titles printed in the category report (spaces go too).
COMPACT_LABEL_PIECES = ("'", "\t", " ", "&quot")
# Removed from ids and titles printed in the keyword report (spaces stay).
DISPLAY_LABEL_PIECES = ("'", "\t", "&quot")
# Removed from a printed metric before it is read as a number.
METRIC_NOISE = ("'", "\t", "&quot", " ")


def clean_product_field(c: Column | str) -> Column:
    """Unwrap a metadata id or title: drop ``u'``, ``[[``, ``]]``, ``'`` and trim."""
    return java_trim(remove_all(c, PRODUCT_WRAPPERS))


def clean_category_piece(c: Column | str) -> Column:
    """Clean one comma piece of a printed category list.

    Single brackets survive (``[Audio``, ``TV]``), as the metadata job leaves them.
    """
    return java_trim(remove_all(remove_all(c, CATEGORY_WRAPPERS), CATEGORY_SECOND_PASS))


def compact_label(c: Column | str) -> Column:
    """Label for the category report: no apostrophes, tabs, spaces or ``&quot``."""
    return java_trim(remove_all(c, COMPACT_LABEL_PIECES))


def display_label(c: Column | str) -> Column:
    """Label for the keyword report: no apostrophes, tabs or ``&quot``; spaces kept."""
    return java_trim(remove_all(c, DISPLAY_LABEL_PIECES))


def strict_int(c: Column | str) -> Column:
    """32-bit integer when the text is a strict integer, else null."""
    c = _col(c)
    return F.when(c.rlike(STRICT_INT_PATTERN), c.try_cast("int"))


def strict_int_or_zero(c: Column | str) -> Column:
    """32-bit integer when the text is a strict integer, else 0 (null stays 0)."""
    return F.coalesce(strict_int(c), F.lit(0))


def digits_count(c: Column | str) -> Column:
    """A vote count written with ASCII digits only, else 0."""
    c = _col(c)
    return F.coalesce(F.when(c.rlike(DIGITS_PATTERN), c.try_cast("bigint")), F.lit(0).cast("bigint"))


def star_rating(c: Column | str) -> Column:
    """Stars 1 to 5 when the rating text is exactly one of '1'..'5', else null."""
    c = _col(c)
    return F.when(c.isin("1", "2", "3", "4", "5"), c.cast("int"))


def printed_number(c: Column | str, noise: Sequence[str] = METRIC_NOISE) -> Column:
    """Read a printed metric after removing ``noise``; null when it is not a number."""
    cleaned = remove_all(c, noise)
    return F.when(cleaned.rlike(NUMBER_PATTERN), cleaned.try_cast("double"))


def keyword_hits(text: Column | str, keywords: Sequence[str] = PRICE_KEYWORDS, match: str = "substring") -> Column:
    """How many distinct keywords the lower-cased text contains (null text: 0).

    ``match="substring"`` counts 'inexpensive' for 'expensive', as the keyword
    job does; ``match="word"`` needs a non-letter, non-digit (or the edge) on
    both sides.
    """
    lowered = F.lower(_col(text))
    hits = [keyword_present(lowered, k, match).cast("int") for k in keywords]
    total = hits[0]
    for h in hits[1:]:
        total = total + h
    return F.coalesce(total, F.lit(0))


def keyword_present(lowered: Column, keyword: str, match: str = "substring") -> Column:
    """Whether a lower-cased text holds ``keyword`` (null for null text)."""
    if match == "substring":
        return lowered.contains(keyword.lower())
    if match == "word":
        return lowered.rlike(word_pattern(keyword))
    raise ValueError(f"unknown match mode {match!r}")


def word_pattern(keyword: str) -> str:
    escaped = "".join("\\" + ch if not ch.isalnum() else ch for ch in keyword.lower())
    return r"(?<![\p{L}\p{Nd}])" + escaped + r"(?![\p{L}\p{Nd}])"


def any_keyword(text: Column | str, keywords: Sequence[str] = PRICE_KEYWORDS) -> Column:
    """True when the lower-cased text holds any keyword; false for null text."""
    lowered = F.lower(_col(text))
    cond = None
    for k in keywords:
        term = lowered.contains(k.lower())
        cond = term if cond is None else (cond | term)
    return F.coalesce(cond, F.lit(False))


# A quoted category name: between u' and the next ', or between u" and the next ".
QUOTED_NAME_PATTERN = "u'([^']*)'|u\"([^\"]*)\""


def quoted_names(c: Column | str) -> Column:
    """Every quoted name of a printed category list, left to right, as printed."""
    matches = F.regexp_extract_all(_col(c), F.lit(QUOTED_NAME_PATTERN), 0)
    # Each match is u'name' or u"name": drop the two leading and one trailing characters.
    return F.transform(matches, lambda m: m.substr(F.lit(3), F.length(m) - 3))


def code_points(c: Column | str) -> Column:
    """Length in Unicode code points; 0 for null."""
    return F.coalesce(F.char_length(_col(c)), F.lit(0))


def is_blank(c: Column | str) -> Column:
    """Null or white space only."""
    c = _col(c)
    return F.coalesce(c.rlike(r"(?U)^\s*\z"), F.lit(True))
