"""Hashed words and word shingles of many texts at a time, in numpy.

Words are runs of anything but ASCII white space; A-Z count as a-z. Each word has a
64-bit hash, made from running sums over the whole batch, and so has each shingle.
"""

from __future__ import annotations

import numpy as np

# Every byte as it counts in a word: 0 for white space, lower case for A-Z.
WORD_BYTES = np.array([0 if b == 32 or 9 <= b <= 13 else b + 32 * (65 <= b <= 90) for b in range(256)], dtype=np.uint8)
BYTE_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15
SLICE_BYTES = 1 << 21


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 ... base ** (n - 1), modulo 2 ** 64."""
    steps = np.full(n, base % (1 << 64), dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def word_hashes(texts: list[str | None], word_bytes: np.ndarray = WORD_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, text after text, and the number of words of each text."""
    encoded = [(t or "").encode() for t in texts]
    data = word_bytes[np.frombuffer(b" ".join([b"", *encoded, b""]), dtype=np.uint8)]
    filled = data != 0
    edge = np.flatnonzero(filled[1:] != filled[:-1]) + 1
    start, end = edge[::2], edge[1::2]
    # Sums over a word are differences of running sums, moved back to the word's start.
    sums = np.cumsum(BYTE_CODES[data] * powers(BASE, len(data)), dtype=np.uint64)
    hashes = mix((sums[end - 1] - sums[start - 1]) * powers(pow(BASE, -1, 1 << 64), len(data))[start])
    text_ends = np.cumsum([len(t) + 1 for t in encoded], dtype=np.int64)
    return hashes, np.diff(np.searchsorted(start, text_ends), prepend=0)


def shingle_sets(texts: list[str | None], width: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's shingles of ``width`` words.

    A text with fewer words has one shingle, all its words; one without words has none.
    """
    hashes, counts = word_hashes(texts)
    whole = max(0, len(hashes) - width + 1)
    shingles = np.zeros(whole, dtype=np.uint64)
    for k in range(width):
        shingles = mix(shingles + hashes[k : k + whole])
    sets, at = [], 0
    for n in counts.tolist():
        if n >= width:
            sets.append(np.unique(shingles[at : at + n - width + 1]))
        else:
            short = np.full(min(n, 1), n, dtype=np.uint64)
            for h in hashes[at : at + n]:
                short = mix(short + h)
            sets.append(short)
        at += n
    return sets
