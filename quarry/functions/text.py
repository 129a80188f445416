"""Text column helpers: delimited parts, labels, words and term normalisation.

Splits don't trim unless asked to: a part after ``', '`` keeps its leading space, because
later steps (the state code of a purchase address, city labels) depend on it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.numbers import ColumnOrName, col


def before_first(c: ColumnOrName, delimiter: str = ",") -> Column:
    """Text before the first ``delimiter``; the whole text when there is none."""
    c = col(c)
    pos = F.instr(c, delimiter)
    return F.when(pos > 0, c.substr(F.lit(1), pos - 1)).otherwise(c)


def after_first(c: ColumnOrName, delimiter: str = ",", trim: bool = False) -> Column:
    """Text after the first ``delimiter``, without blanks at its ends if ``trim``; NULL when there is none."""
    c = col(c)
    pos = F.instr(c, delimiter)
    rest = F.when(pos > 0, c.substr(pos + F.lit(len(delimiter)), F.length(c)))
    return F.trim(rest) if trim else rest


def part_from_right(c: ColumnOrName, n: int, delimiter: str = ",", trim: bool = False) -> Column:
    """The ``n``-th ``delimiter``-separated part counted from the right (1 = last).

    With ``trim`` without blanks at its ends; a missing or empty part is NULL.
    """
    parts = F.split(col(c), _literal_pattern(delimiter))
    part = F.try_element_at(parts, F.lit(-n))
    return F.nullif(F.trim(part) if trim else part, F.lit(""))


def part_from_left(c: ColumnOrName, index: int, delimiter: str = ",") -> Column:
    """The ``index``-th (0-based) part from the left, untrimmed; NULL when out of range."""
    return F.get(F.split(col(c), _literal_pattern(delimiter)), index)


def city_label(address: ColumnOrName) -> Column:
    """``' City (ST)'`` from ``'street, City, ST zip'``; the city keeps its leading space."""
    address = col(address)
    city = part_from_left(address, 1, ",")
    state = part_from_left(part_from_left(address, 2, ","), 1, " ")
    return F.concat(city, F.lit(" ("), state, F.lit(")"))


def whitespace_tokens(c: ColumnOrName) -> Column:
    """Words split on runs of Unicode white space, in order; NULL text gives ``[]``."""
    return F.coalesce(F.regexp_extract_all(col(c), F.lit(r"(?U)\S+"), 0), F.array().cast("array<string>"))


def without_words(words: Column, stop_words: list[str]) -> Column:
    """Drop array elements exactly equal (case-sensitive) to one of ``stop_words``."""
    stop = F.array(*[F.lit(w) for w in stop_words]) if stop_words else F.array().cast("array<string>")
    return F.filter(words, lambda w: ~F.array_contains(stop, w))


# A Unicode word character followed by word characters or apostrophes.
TERM_PATTERN = r"(?U)\w[\w']*"


def word_terms(word: ColumnOrName) -> Column:
    """Normalised terms of one word: lower case, word-character runs, a final 's dropped."""
    runs = F.regexp_extract_all(F.lower(col(word)), F.lit(TERM_PATTERN), 0)
    return F.transform(runs, lambda t: F.regexp_replace(t, "'s$", ""))


def _literal_pattern(delimiter: str) -> str:
    special = set(r".^$*+?()[]{}|\/")
    return "".join("\\" + ch if ch in special else ch for ch in delimiter)
