"""Document fingerprints by winnowing, in DataFrame functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscal_lake.llm.shared import once

#: Bits of a packed fingerprint that hold the place of its gram.
PLACE_BITS = 31
LAST_PLACE = (1 << PLACE_BITS) - 1
LAST_HASH = (1 << 32) - 1
#: No packed fingerprint is greater.
NO_PRINT = (1 << 63) - 1


def _least_of_each(values: Column, window: int) -> Column:
    """For each value the least of the ``window`` values that end there, or of as many as there are."""

    def with_later(step: int) -> Callable[[Column], Column]:
        # The function must have one parameter only: a second one would be given the place in the array.
        return lambda least: F.zip_with(least, F.slice(least, step + 1, F.size(least)), lambda one, other: F.least(one, other))

    least, span = F.concat(F.array_repeat(F.lit(NO_PRINT), window - 1), values), 1
    while span < window:
        step = min(span, window - span)
        least = once(least, with_later(step))
        span += step
    return F.slice(least, 1, F.size(values))


def with_fingerprints(frame: DataFrame, text: str, into: str, gram: int = 5, window: int = 8) -> DataFrame:
    """Add the fingerprints of column ``text`` as column ``into``: packed longs, in order of place.

    Every ``gram`` characters in a row are hashed, and of every ``window`` hashes in a row the least is
    chosen, the rightmost of equal ones. So two texts that share ``gram + window - 1`` characters in a row
    share a fingerprint, be they a few words or one long word. The first hashes of a text also end windows
    of fewer, so short texts that begin alike share one too. White space counts as one space, and none at the ends. A text shorter than a gram is one gram; null and blank texts have no
    fingerprints. Unpack with :func:`hashes_of` and :func:`places_of`. All other columns and rows stay.
    """
    # Single spaces are left alone, as most white space is.
    spaced = F.trim(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"\s{2,}|[^\S ]", " "))

    def grams(spaced: Column) -> Column:
        found = F.regexp_extract_all(spaced, F.lit(f"(?s)(?=(.{{{gram}}}))."), F.lit(1))
        return F.when(F.char_length(spaced) >= gram, found).when(spaced != "", F.array(spaced)).otherwise(F.array().cast("array<string>"))

    def pack(grams: Column) -> Column:
        # The hash comes first, then how far the place is from the last one, so that the least is the rightmost.
        return F.transform(grams, lambda gram, place: F.shiftleft(F.xxhash64(gram).bitwiseAND(F.lit(LAST_HASH)), PLACE_BITS) + (F.lit(LAST_PLACE) - place))

    return frame.withColumn(into, once(once(once(spaced, grams), pack), lambda packed: F.array_distinct(_least_of_each(packed, window))))


def hashes_of(fingerprints: Column) -> Column:
    """The distinct 32-bit hashes of packed fingerprints, sorted."""
    # Arrays that can't hold null are sorted much faster.
    return F.sort_array(F.array_distinct(F.transform(fingerprints, lambda value: F.coalesce(F.shiftright(value, PLACE_BITS), F.lit(0).cast("long")))))


def places_of(fingerprints: Column) -> Column:
    """For each packed fingerprint the number of its gram's first character, from 0."""
    return F.transform(fingerprints, lambda value: F.lit(LAST_PLACE) - value.bitwiseAND(F.lit(LAST_PLACE)))


def likeness(one: Column, other: Column) -> Column:
    """The share of hashes that two arrays of distinct hashes have in common, from 0 to 1; 1 if both are empty."""
    total = F.size(one) + F.size(other)
    return F.when(total == 0, 1.0).otherwise(2 * F.size(F.array_intersect(one, other)) / total)


def as_text(hashes: Column) -> Column:
    """Hashes in hexadecimal digits, joined by commas."""
    return F.array_join(F.transform(hashes, F.hex), ",")
