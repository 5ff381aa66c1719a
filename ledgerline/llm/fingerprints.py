"""SimHash fingerprints of whole Arrow batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from ledgerline.llm.words import split_words

SEED = 42
#: For each byte, its eight bits in eight bytes of an integer; up to 255 such integers add up without a carry.
_SPREAD = np.array([sum(((b >> i) & 1) << (8 * i) for i in range(8)) for b in range(256)], np.uint64)


def simhashes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """A 64-bit fingerprint per text: bit i is set if it is in over half of the text's shingle hashes.

    Shingles are runs of lower-cased words between blanks, joined by a space, repeats
    included. A text of fewer words is one shingle; one without words has fingerprint 0.
    """
    words = split_words(texts)
    sizes = np.diff(words.offsets)
    begins = words.offsets[:-1] + np.arange(len(words))
    ends = begins + sizes
    joined = np.full(len(words.data) + len(words), 32, np.uint8)
    inside = np.ones(len(joined), bool)
    inside[ends] = False
    joined[inside] = words.data
    counts = np.diff(words.bounds)
    shingles = np.where(counts > 0, np.maximum(counts - shingle_words + 1, 1), 0)
    first = np.repeat(words.bounds[:-1], shingles) + within(shingles)
    last = np.minimum(first + shingle_words, np.repeat(words.bounds[1:], shingles)) - 1
    buffer, xxh64 = joined.tobytes(), xxhash.xxh64_intdigest
    spans = zip(begins[first].tolist(), ends[last].tolist())
    hashes = np.fromiter((xxh64(buffer[a:b], SEED) for a, b in spans), np.uint64, len(first))
    ones = _bit_counts(hashes, shingles)
    return ((2 * ones > shingles[:, None]).astype(np.uint64) << np.arange(64, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)


def within(sizes: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... within each of consecutive groups of the given sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _bit_counts(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For consecutive groups of hashes, how many have each of the 64 bits."""
    counts = np.zeros((len(sizes), 64), np.int64)
    if not len(hashes):
        return counts
    lanes = _SPREAD[hashes.view(np.uint8).reshape(-1, 8)]
    parts = np.flatnonzero(within(sizes) % 255 == 0)
    sums = np.add.reduceat(lanes, parts, axis=0).view(np.uint8).reshape(-1, 64)
    filled = np.flatnonzero(sizes)
    starts = np.searchsorted(parts, (np.cumsum(sizes) - sizes)[filled])
    counts[filled] = np.add.reduceat(sums, starts, axis=0, dtype=np.int64)
    return counts
