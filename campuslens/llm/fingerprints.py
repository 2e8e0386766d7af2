"""Document fingerprints that keep a fixed fraction of all shingle hashes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
FRACTION = 8  # one of so many hashes is kept


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def sketch(text: Column, shingle_words: int = SHINGLE_WORDS, fraction: int = FRACTION) -> Column:
    """The sorted hashes of a text's word shingles that fall below a fixed threshold.

    The threshold doesn't depend on the text, so sketches of any sizes can be
    compared, and the union of two sketches is the sketch of both texts
    together.  If no hash falls below it the smallest one is kept, so that
    short texts can be told apart too; a text with fewer words than a shingle
    has its whole word sequence as one.  NULL and blank texts have an empty
    sketch.
    """
    limit = -(2**63) + 2**64 // fraction

    def shingles(hashes: Column) -> Column:
        places = F.sequence(F.lit(0), F.greatest(F.size(hashes) - shingle_words, F.lit(0)))
        return F.transform(places, lambda k: F.xxhash64(*[F.get(hashes, k + j) for j in range(shingle_words)]))

    def kept(hashes: Column) -> Column:
        below = F.filter(hashes, lambda x: x < limit)
        return _let(below, lambda low: F.when(F.size(low) > 0, F.array_sort(F.array_distinct(low)))
                    .otherwise(F.array(F.array_min(hashes))))

    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[ \t-\r]+"), lambda w: w != "")
    return _let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: F.when(
        F.size(hashes) > 0, _let(shingles(hashes), kept)).otherwise(F.array().cast("array<bigint>")))


def fingerprint(hashes: Column) -> Column:
    """A sketch as text: 16 hexadecimal digits for each hash."""
    return F.concat_ws("", F.transform(hashes, lambda x: F.lpad(F.hex(x), 16, "0")))


def likeness(one: Column, other: Column) -> Column:
    """Estimated Jaccard similarity of two sketched texts; two empty ones are alike."""
    common = F.size(F.array_intersect(one, other))
    total = F.size(one) + F.size(other) - common
    return F.when(total == 0, 1.0).otherwise(common / total)


def containment(one: Column, other: Column, fraction: int = FRACTION) -> Column:
    """Estimated share of the first text's shingles that the other one holds too.

    Only hashes below the threshold of the sketches can tell: a longer text
    doesn't keep others.  NULL if a text with words has none of them.
    """
    low = F.filter(one, lambda x: x < -(2**63) + 2**64 // fraction)
    return F.when(F.size(one) == 0, 1.0).when(F.size(low) > 0, F.size(F.array_intersect(low, other)) / F.size(low))
