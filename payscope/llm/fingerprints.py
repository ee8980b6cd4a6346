"""Homomorphic fingerprints of texts as multisets of paragraphs, in built-in functions only.

Each paragraph is hashed to a wide vector, and a fingerprint is the sum of those vectors with every
lane taken modulo 2**32 (Bellare and Micciancio 1997). So the order of paragraphs does not matter,
their number does, and a stored fingerprint can follow an edit without the rest of the text.

A paragraph is a non-empty line. Null and empty texts have none and share the zero fingerprint.
Everything but `combined` is a column expression: it needs no shuffle, treats repeated rows alike,
and sees no other column. A text of any length is summed in one accumulator.

The fingerprints guard against accidents, not against someone who sets out to forge a collision.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

LANES = 64
LANE_BITS = 32

# A paragraph fills only half of each lane. Sums then seldom wrap around, which keeps them a random
# projection of the paragraph counts, and so lets `likeness` read overlap from them.
_ENTRY_BITS = 16


def text_fingerprint(text: Column | str) -> Column:
    """The fingerprint of a text, as an array of `LANES` signed integers."""
    paragraphs = F.array_remove(F.split(F.coalesce(text, F.lit("")), "\n"), "")
    digests = F.transform(paragraphs, lambda paragraph: F.unhex(F.sha2(paragraph, 256)))

    def add_paragraph(lanes: Column, digest: Column) -> Column:
        return F.transform(
            lanes,
            lambda lane, place: lane
            + F.shiftright(F.xxhash64(place, digest), 64 - _ENTRY_BITS),
        )

    zero = F.array_repeat(F.lit(0).cast("long"), LANES)
    return F.transform(F.aggregate(digests, zero, add_paragraph), _signed_residue)


def add_paragraphs(stored: Column | str, paragraphs: Column | str) -> Column:
    """The fingerprint after the paragraphs of a text are added anywhere."""
    return F.zip_with(
        stored,
        text_fingerprint(paragraphs),
        lambda a, b: _signed_residue(a.cast("long") + b),
    )


def delete(stored: Column | str, paragraphs: Column | str) -> Column:
    """The fingerprint after the paragraphs of a text are taken out. It undoes `insert`."""
    return F.zip_with(
        stored,
        text_fingerprint(paragraphs),
        lambda a, b: _signed_residue(a.cast("long") - b),
    )


def aggregate_fingerprints(stored: Column | str) -> Column:
    """An aggregate: the fingerprint of all paragraphs of a group, such as a source or a corpus.

    Lanes are summed before the shuffle. No rows give the zero fingerprint.
    """
    sums = (F.coalesce(F.sum(F.get(stored, place)), F.lit(0)) for place in range(LANES))
    return F.array(*map(_signed_residue, sums))


def tanimoto_similarity(first: Column | str, second: Column | str) -> Column:
    """Estimate the share of paragraphs that two texts have in common, from 0 to 1.

    This is the Tanimoto coefficient of the fingerprints. It is 1 only if they are equal, and
    mostly below 0.15 for unrelated texts. A null fingerprint gives null.
    """
    shared = _lane_sum(F.zip_with(first, second, lambda a, b: a.cast("double") * b))
    apart = _lane_sum(
        F.zip_with(first, second, lambda a, b: (a.cast("double") - b) ** 2)
    )
    overlap = F.greatest(shared, F.lit(0.0))
    return F.when(apart == 0, 1.0).otherwise(overlap / (overlap + apart))


def to_hex(stored: Column | str) -> Column:
    """A fingerprint as text, with eight hex digits per lane."""
    digits = F.transform(
        stored, lambda lane: F.substring(F.lpad(F.hex(lane), 16, "0"), 9, 8)
    )
    return F.array_join(digits, "")


def from_hex(text: Column | str) -> Column:
    """The fingerprint that `to_hex` wrote."""
    lanes = F.regexp_extract_all(text, F.lit(".{8}"), 0)
    return F.transform(
        lanes, lambda digits: _signed_residue(F.conv(digits, 16, 10).cast("long"))
    )


def _signed_residue(lane: Column) -> Column:
    """A long modulo 2**LANE_BITS, as the residue nearest to zero."""
    return F.shiftright(F.shiftleft(lane, 64 - LANE_BITS), 64 - LANE_BITS).cast("int")


def _lane_sum(lanes: Column) -> Column:
    return F.aggregate(lanes, F.lit(0.0), lambda total, lane: total + lane)
