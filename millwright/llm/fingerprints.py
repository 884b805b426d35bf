"""Document fingerprints by consistent weighted sampling.

A text is a bag of word pairs weighted by their counts. Each sample draws one pair and a
level of its weight, by random numbers that come from the pair's 64-bit hash alone; two
texts draw the same with a probability equal to their generalised Jaccard similarity (the
sum of the smaller weights over the sum of the larger ones), however long they are.

A pair has gamma-distributed r and c and a uniform b for each sample, and the smallest
c * exp(-r * (t - b + 1)) at its level t = floor(log(weight) / r + b) wins. With independent
exponential numbers x, y and z, r = z + log(1 + y / x), c = x + y and b = z / r have just these
distributions, and the value is x * exp(-r * t). So a pair that occurs once needs x only.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from xxhash import xxh64_intdigest

from millwright.llm.batches import slices, split_words

SAMPLES = 64
#: Texts are handled in parts of this size, and their pairs in blocks whose samples fit a processor's cache.
PART_BYTES = 1 << 18
BLOCK = 1 << 10
#: An odd factor for each sample, and those that mix the bits of a hash.
FACTORS = np.random.default_rng(11).integers(0, 1 << 64, SAMPLES, np.uint64) | np.uint64(1)
MIX, NEXT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
HALF = np.uint64(32)


def word_pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and count of each distinct word pair; a lone word pairs with nothing."""
    words = split_words(texts)
    nothing = len(words.vocabulary)
    hashes = np.array([*map(xxh64_intdigest, words.vocabulary), 0], np.uint64)
    rows, second = words.rows, np.roll(words.codes, -1)
    last = np.zeros(len(rows), bool)
    last[words.starts[1:][np.diff(words.starts) > 0] - 1] = True
    alone = np.diff(words.starts)[rows] == 1
    second[last] = nothing
    kept = ~last | alone
    keys = (rows[kept] * (nothing + 1) + words.codes[kept]) * (nothing + 1) + second[kept]
    keys, counts = np.unique(keys, return_counts=True)
    keys, second = np.divmod(keys, nothing + 1)
    rows, first = np.divmod(keys, nothing + 1)
    return rows, (hashes[first] * MIX + hashes[second]) * NEXT, counts


def mixed(hashes: np.ndarray, factor: np.ndarray | np.uint64) -> np.ndarray:
    """Other evenly spread hashes; different ones stay different."""
    out = hashes * factor
    out ^= out >> HALF
    out *= MIX
    return out


def exponential(hashes: np.ndarray) -> np.ndarray:
    """Exponentially distributed numbers that grow with the hashes."""
    return -np.log1p(-((hashes >> np.uint64(12)) + 0.5) * 2.0**-52)


def heavier(drawn: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """What pairs of higher counts draw instead of what they draw at a count of one.

    The upper 40 bits order the draws, the others tell pairs and levels apart.
    """
    others = mixed(drawn, NEXT)
    x, y, z = exponential(drawn), exponential(others), exponential(mixed(others, NEXT))
    r = z + np.log1p(y / x)
    level = np.floor((np.log(counts)[:, None] + z) / r)
    order = (-np.expm1(-x * np.exp(-r * level)) * 2.0**40).astype(np.uint64)
    named = mixed(drawn + level.astype(np.uint64) * NEXT, NEXT)
    return np.where(level > 0, order << np.uint64(24) | named >> np.uint64(40), drawn)


def samples(texts: pa.Array) -> np.ndarray:
    """Sixteen bits for each sample of each text; zeros where a text has no words."""
    rows, hashes, counts = word_pairs(texts)
    least = np.full((len(texts), SAMPLES), np.iinfo(np.uint64).max)
    for start in range(0, len(rows), BLOCK):
        block = slice(start, start + BLOCK)
        drawn = mixed(hashes[block, None], FACTORS)
        more = np.flatnonzero(counts[block] > 1)
        if len(more):
            drawn[more] = heavier(drawn[more], counts[block][more])
        starts = np.flatnonzero(np.diff(rows[block], prepend=-1))
        owners = rows[block][starts]
        least[owners] = np.minimum(least[owners], np.minimum.reduceat(drawn, starts, axis=0))
    out = np.zeros(least.shape, np.uint16)
    found = np.unique(rows)
    out[found] = mixed(least[found], NEXT) >> np.uint64(48)
    return out


def _hex(texts: pa.Array) -> list[str]:
    return [row.tobytes().hex() for row in samples(texts).astype(">u2")]


@F.pandas_udf(StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """The fingerprint of a whole text: four hex digits for each sample.

    Equal texts have equal fingerprints; null and empty texts have that of no words.
    """
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], names=["text"])
    return pd.Series([f for _, part in slices([batch], most=PART_BYTES) for f in _hex(part)], dtype=object)


def likeness(a: str, b: str) -> Column:
    """Share of equal samples of two fingerprint columns, an estimate of their texts' similarity."""
    return F.expr(
        f"size(filter(sequence(0, {SAMPLES - 1}), i -> substr({a}, 4 * i + 1, 4) = substr({b}, 4 * i + 1, 4)))"
        f" / {float(SAMPLES)}D"
    )
