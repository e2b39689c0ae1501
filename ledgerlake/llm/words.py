"""Words, hashes and shingles of UTF-8 text, for use inside Spark tasks.

Texts arrive as bytes. ``bytes.split`` and ``bytes.lower`` know ASCII only, so words are runs of
anything but space, tab, newline, vertical tab, form feed and carriage return, and only A-Z change.
"""

from __future__ import annotations

import numpy as np
import xxhash

#: The same set of white space for Spark's regular expressions.
WORD = r"[^\x20\x09-\x0D]+"

_MIX = np.uint64(0x9E3779B97F4A7C15)
_FOLD = np.uint64(32)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A stable 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each run of ``width`` words; of the whole sequence if it is shorter."""
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    last = len(hashes) - width + 1
    mixed = hashes[:last] * _MIX
    for k in range(1, width):
        mixed ^= mixed >> _FOLD
        mixed += hashes[k : last + k]
        mixed *= _MIX
    return mixed ^ (mixed >> _FOLD)


def shingles(text: bytes | None, width: int) -> np.ndarray:
    """The distinct ``width``-word shingles of a text as sorted hashes, letters A-Z lower-cased."""
    return np.unique(window_hashes(word_hashes((text or b"").lower().split()), width))
