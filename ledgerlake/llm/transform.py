"""Repeated strings of a fixed length, found on a Burrows-Wheeler transform.

The suffixes of a text that start with the same string lie next to each other in the sorted order, as an
interval. ``repeats`` finds the intervals breadth first: all of one string length are extended backward by every
character that precedes them, which gives the intervals of strings longer by one. The end of a new interval is a
place where neighbouring suffixes have exactly the extended length less one in common. Common prefixes thus
become known by increasing value, and the search stops at the wanted length: neighbours whose common prefix is
still unknown then share at least that much.

Sorting doubles the length of the compared strings until it reaches the wanted one. The intervals of the last shorter
length are known from there, and the search starts with them.
"""

from __future__ import annotations

import numpy as np


def _order(keys: list[np.ndarray], bits: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Places in order of their keys, and for each but the first whether its keys differ from those before."""
    n = len(keys[0])
    place = (n - 1).bit_length()
    if sum(bits) + place > 64:
        order = np.lexsort(keys[::-1])
        return order, np.any([(k := key[order])[1:] != k[:-1] for key in keys], axis=0)
    # One number holds the keys and the place, since plain numbers sort fastest.
    packed = keys[0].astype(np.uint64)
    for key, size in zip(keys[1:], bits[1:], strict=True):
        packed <<= np.uint64(size)
        packed |= key
    packed <<= np.uint64(place)
    packed |= np.arange(n, dtype=np.uint64)
    packed.sort()
    order = (packed & np.uint64((1 << place) - 1)).astype(np.int64)
    packed >>= np.uint64(place)
    return order, packed[1:] != packed[:-1]


def sorted_suffixes(text: np.ndarray, depth: int) -> tuple[np.ndarray, int, np.ndarray]:
    """Starts of the suffixes of ``text`` in order of their first ``depth`` bytes or more; the text is a circle.

    Also a length below ``depth``, and the places in that order where suffixes differ from those before in so many bytes.
    """
    n = len(text)
    place = (n - 1).bit_length()
    # The first keys hold as many characters as fit beside a place.
    used = np.flatnonzero(np.bincount(text, minlength=256))
    code = np.zeros(256, np.uint64)
    code[used] = np.arange(len(used))
    coded, width, room = code[text], 1, len(used)
    keys = coded
    while room * len(used) < 1 << (64 - place) and width < depth and len(used) > 1:
        keys = keys * np.uint64(len(used)) + np.roll(coded, -width)
        width, room = width + 1, room * len(used)
    order, new = _order([keys], [room.bit_length() if room & (room - 1) else room.bit_length() - 1])
    shorter, differ = 0, np.zeros(n - 1, bool)
    while width < depth:
        shorter, differ = width, new
        ranks = np.zeros(n, np.uint32)
        ranks[order[1:]] = np.cumsum(new, dtype=np.uint32)
        order, new = _order([ranks, np.roll(ranks, -width)], [place, place])
        width *= 2
    return order, shorter, np.flatnonzero(differ) + 1


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of all ranges, one range after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1]) + np.repeat(starts - ends + sizes, sizes)


def repeats(text: np.ndarray, length: int, copies: np.ndarray | None = None) -> np.ndarray:
    """For each place of ``text`` (bytes), whether the ``length`` bytes from there occur more than once.

    ``copies`` says for how many occurrences each place stands, by default one. The text is read as a circle. It
    must be longer than ``length`` and shorter than 2 ** 31.
    """
    n = len(text)
    order, done, bounds = sorted_suffixes(text, length)
    # The suffix that starts one byte earlier, for each suffix in order.
    earlier = np.empty(n, np.int64)
    earlier[np.argsort(text[order - 1], kind="stable")] = np.arange(n)
    first = text[order]

    known = np.zeros(n + 1, bool)
    known[[0, n]] = True
    known[bounds] = True
    starts = np.concatenate([[0], bounds])
    sizes = np.diff(np.append(starts, n))
    for _ in range(length - done):
        owner = np.repeat(np.arange(len(starts)), sizes)
        reached = (earlier[_ranges(starts, sizes)] << 32) | owner
        reached.sort()
        reached, owner = reached >> 32, reached & 0xFFFFFFFF
        char = first[reached]
        cut = np.flatnonzero((owner[1:] != owner[:-1]) | (char[1:] != char[:-1])) + 1
        starts = reached[np.concatenate([[0], cut])]
        sizes = np.diff(np.concatenate([[0], cut, [len(reached)]]))
        fresh = ~known[starts + sizes]
        starts, sizes = starts[fresh], sizes[fresh]
        if not len(starts):
            break
        known[starts + sizes] = True
    equal = np.flatnonzero(known)
    total = np.diff(equal) if copies is None else np.add.reduceat(copies[order], equal[:-1])
    found = np.empty(n, bool)
    found[order] = np.repeat(total > 1, np.diff(equal))
    return found
