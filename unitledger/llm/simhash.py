"""Fingerprints of texts whose bits agree the more, the more the texts share.

Every run of five words has a hash. Each of its bits votes for or against the
same bit of the fingerprint, with the weight of the run. Fingerprints within a
few bits of each other are found through tables in which another block of bits
comes first each time: two that differ in fewer bits than there are blocks agree
in one block at least.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unitledger.llm.words import mix, shingle_hashes, word_hashes

SHINGLE_WORDS = 5
BITS = 256
#: Runs that vote at once, which bounds the memory a long text takes.
VOTING_AT_ONCE = 1 << 14


def vote(text: str | None) -> str:
    """The fingerprint in hexadecimal. A run that occurs n times weighs 1 + ln n; no words give all zeros."""
    runs, counts = np.unique(shingle_hashes(word_hashes(text), SHINGLE_WORDS), return_counts=True)
    votes = np.zeros(BITS, np.float64)
    lanes = np.arange(1, BITS // 64 + 1, dtype=np.uint64)
    for start in range(0, len(runs), VOTING_AT_ONCE):
        part = slice(start, start + VOTING_AT_ONCE)
        hashes = mix(runs[part, None] + mix(lanes)[None, :])
        bits = np.unpackbits(hashes.view(np.uint8), axis=1)
        weights = (1 + np.log(counts[part])).astype(np.float32)
        votes += 2.0 * (weights @ bits.astype(np.float32)) - weights.sum()
    return np.packbits(votes > 1e-3).tobytes().hex()


def fingerprint(text: Column) -> Column:
    """The fingerprint of a whole text as ``BITS`` / 4 hexadecimal digits; NULL counts as empty."""

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(vote)

    return of(text)


def _words(value: Column) -> list[Column]:
    """The fingerprint as 32-bit numbers."""
    return [F.conv(F.substring(value, 8 * i + 1, 8), 16, 10).cast("long") for i in range(BITS // 32)]


def distance(one: Column, other: Column) -> Column:
    """In how many bits two fingerprints differ."""
    different = [F.bit_count(a.bitwiseXOR(b)) for a, b in zip(_words(one), _words(other), strict=True)]
    return sum(different[1:], different[0])


def likeness(one: Column, other: Column) -> Column:
    """The share of equal bits: 1 for equal texts, about one half for texts that share nothing."""
    return 1 - distance(one, other) / BITS


def near_fingerprints(prints: DataFrame, radius: int = 7, column: str = "fingerprint") -> DataFrame:
    """(left, right, distance) for all pairs of different fingerprints that differ in at most ``radius`` bits.

    This finds texts that are almost equal, not all that are alike. Of texts that share
    99 % of their runs of words (Jaccard similarity), a radius of 7 finds about half and
    15 nearly all; at 95 % it is none and one in seven, and at 80 % none with either.
    ``jaccard_join`` finds all pairs from 80 % on.

    Equal fingerprints are compared once; join the result to the documents by
    fingerprint. ``radius`` + 1 must divide the fingerprint's digits: 1, 3, 7 or 15.
    Large blocks are split by Spark's handling of skewed joins. NULL
    fingerprints have no partners, an empty table gives an empty result.
    """
    blocks = radius + 1
    digits = BITS // 4 // blocks
    if digits * blocks * 4 != BITS:
        raise ValueError(f"a radius of {radius} does not divide {BITS} bits into equal blocks")
    distinct = prints.select(F.col(column).alias("print")).where("print is not null").distinct()

    def part(value: Column, i: int) -> Column:
        return F.substring(value, digits * i + 1, digits)

    table = distinct.select("print", F.posexplode(F.array(*(part(F.col("print"), i) for i in range(blocks)))).alias("block", "front"))
    left, right = table.withColumnRenamed("print", "left"), table.withColumnRenamed("print", "right")
    earlier = F.lit(False)
    for i in range(blocks):
        earlier = earlier | ((F.col("block") > i) & (part(F.col("left"), i) == part(F.col("right"), i)))
    return (
        left.join(right, ["block", "front"])
        .where((F.col("left") < F.col("right")) & ~earlier)
        .select("left", "right", distance(F.col("left"), F.col("right")).alias("distance"))
        .where(F.col("distance") <= radius)
    )
