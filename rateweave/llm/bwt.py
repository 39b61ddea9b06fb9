"""Repeated strings of a text by interval expansion on its Burrows-Wheeler transform.

Suffixes that start with the same string stand together in sorted order.
Putting a character before the string leads to another such interval, found
through the transform.  Extending all intervals breadth first meets the
common prefixes of neighboring suffixes by increasing length, so the search
can stop at the length of interest: neighbors not yet told apart share at
least that much.
"""

from __future__ import annotations

import numpy as np

SEPARATOR = 0xFF


def encode(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All parts in one text, each closed by a separator, and where each starts.

    Bytes are raised by one to make room for the end mark, the only zero.
    The highest bytes never occur in UTF-8.
    """
    joined = np.frombuffer(b"\xff".join(parts) + b"\xff\xff", np.uint8)
    text = np.where(joined < 0xFD, joined + np.uint8(1), np.uint8(SEPARATOR))
    text[-1] = 0
    sizes = np.array([len(p) + 1 for p in parts])
    return text, np.cumsum(sizes) - sizes


def sort_suffixes(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix starts in order of their first ``depth`` bytes or more.

    Also returns each neighbor's common prefix with the one before, up to 7;
    8 stands for anything longer.
    """
    size = len(text)
    key = text.astype(np.uint64)
    for width in (1, 2, 4):
        ahead = np.zeros(size, np.uint64)
        ahead[: max(0, size - width)] = key[width:]
        key = (key << np.uint64(8 * width)) | ahead
    order = np.argsort(key)
    ordered = key[order]
    differing = ordered[1:] ^ ordered[:-1]
    common = np.zeros(size, np.int8)
    for length in range(1, 9):
        common[1:] += (differing >> np.uint64(64 - 8 * length)) == 0
    rank, length = np.empty(size, np.int64), 8
    rank[order] = np.cumsum(common < 8)
    while length < depth:
        ahead = np.zeros(size, np.int64)
        ahead[: max(0, size - length)] = rank[length:]
        key = rank * (size + 1) + ahead
        order = np.argsort(key)
        ordered = key[order]
        fresh = np.concatenate(([True], ordered[1:] != ordered[:-1]))
        rank[order] = np.cumsum(fresh)
        length *= 2
        if fresh.all():
            break
    return order, common


def shared_prefixes(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix starts in order, and which share ``length`` bytes with the one before."""
    order, common = sort_suffixes(text, length)
    size = len(text)
    before = text[order - 1]
    by_character = np.argsort(before, kind="stable")
    to_extended = np.empty(size, np.int32)
    to_extended[by_character] = np.arange(size, dtype=np.int32)
    same = before[by_character[1:]] == before[by_character[:-1]]
    previous, following = np.full(size, -1, np.int32), np.full(size, size, np.int32)
    previous[by_character[1:][same]] = by_character[:-1][same]
    following[by_character[:-1][same]] = by_character[1:][same]

    told_apart = np.append(common < 8, True)
    # Intervals of the strings of eight bytes whose upper neighbor differs in
    # the eighth byte only: the sort has already taken the first steps.
    starts = np.flatnonzero(common < 8)
    ends = np.append(starts[1:], size)
    latest = np.append(common, 0)[ends] == 7
    starts, ends = starts[latest], ends[latest]
    for _ in range(8, length):
        if not len(starts):
            break
        sizes = ends - starts
        shift = np.cumsum(sizes) - sizes
        inside = np.arange(sizes.sum()) + np.repeat(starts - shift, sizes)
        first = previous[inside] < np.repeat(starts, sizes)
        last = following[inside] >= np.repeat(ends, sizes)
        starts = np.sort(to_extended[inside[first]])
        ends = np.sort(to_extended[inside[last]]) + 1
        fresh = ~told_apart[ends]
        starts, ends = starts[fresh], ends[fresh]
        told_apart[ends] = True
    return order, ~told_apart[:size]


def repeated_starts(parts: list[bytes], length: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Per part, which starts have a string of ``length`` bytes found elsewhere too.

    The second result marks one start for each different string.
    """
    text, offsets = encode(parts)
    order, shared = shared_prefixes(text, length)
    repeated, leading = np.zeros(len(text), bool), np.zeros(len(text), bool)
    repeated[order[shared]] = True
    repeated[order[:-1][shared[1:]]] = True
    leading[order[~shared]] = True
    spans = [(int(at), int(at) + max(0, len(p) - length + 1)) for at, p in zip(offsets, parts)]
    return [repeated[a:b] for a, b in spans], [leading[a:b] for a, b in spans]
