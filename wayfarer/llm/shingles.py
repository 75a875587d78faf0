"""Word shingles of a text as sorted sets of 64-bit hashes."""

from __future__ import annotations

import numpy as np

from wayfarer.llm.text import ASCII_SPACE

WORD = np.uint64
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)
BLOCK = 1 << 16


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word, one to one."""
    x = (x ^ (x >> WORD(32))) * WORD(0xD6E8FEB86659FD93)
    x = (x ^ (x >> WORD(32))) * WORD(0xD6E8FEB86659FD93)
    return x ^ (x >> WORD(32))


def powers(of: int, n: int) -> np.ndarray:
    """``of`` to the powers 0 to ``n`` - 1, modulo 2**64."""
    steps = np.full(n, of, WORD)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def byte_values() -> np.ndarray:
    """A value for each byte: one for both cases of an ASCII letter."""
    values = mix(np.arange(1, 257, dtype=WORD))
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


VALUES = byte_values()
IS_SPACE = np.isin(np.arange(256), list(ASCII_SPACE.encode()))
UP, DOWN = powers(BASE, BLOCK + 1), powers(INVERSE, BLOCK + 1)


def hashed_words(data: np.ndarray, separates: np.ndarray = IS_SPACE
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of the UTF-8 bytes ``data`` begins, and a hash of it, in order.

    ``separates`` says for each byte value whether it parts words.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, WORD)
    edges = np.diff(separates[data].astype(np.int8), prepend=1, append=1)
    starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    up, down = ((UP, DOWN) if len(data) <= BLOCK else
                (powers(BASE, len(data) + 1), powers(INVERSE, len(data) + 1)))
    sums = np.zeros(len(data) + 1, WORD)
    np.cumsum(VALUES[data] * up[:len(data)], out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(text: str) -> np.ndarray:
    """One hash per word, in order; words are parted by ASCII white space."""
    return hashed_words(np.frombuffer(text.encode(), np.uint8))[1]


def shingle_set(text: str, width: int) -> np.ndarray:
    """The distinct runs of ``width`` words, sorted by hash.

    A shorter text has one shingle, its whole sequence of words; without words it
    has none.
    """
    words = word_hashes(text)
    if len(words) < width:
        width = len(words)
        if not width:
            return words
    joined = np.full(len(words) - width + 1, width, WORD)
    for i in range(width):
        joined = mix(joined * WORD(BASE) + words[i:len(words) - width + 1 + i])
    return np.unique(joined)
