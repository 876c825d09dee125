"""Words of texts as 64-bit hashes, for tasks that compare many texts word by word.

Everything works on UTF-8 bytes: characters beyond ASCII consist of bytes from
0x80 only, so cutting at ASCII characters cuts both in the same places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

PIECE = 1 << 18  # bytes hashed at once; their numbers take many times as much memory
FACTOR = 0x9E3779B97F4A7C15  # odd, hence invertible modulo 2**64
BYTE_CODES = np.random.default_rng(11).integers(1, 2**64, 256, dtype=np.uint64)
BYTE_CODES[32] = 0
SEEDS = np.random.default_rng(12).integers(1, 2**64, 64, dtype=np.uint64) | np.uint64(1)


def cutter(breaks: bytes) -> bytes:
    """A translation table that puts a space for each of the given bytes and a-z for A-Z."""
    return bytes(32 if c in breaks else c + 32 if 65 <= c <= 90 else c for c in range(256))


BLANKS = cutter(b" \t\n\x0b\f\r")
NO_LETTERS = cutter(bytes(c for c in range(128) if not chr(c).isalnum()))


def mixed(x: np.ndarray) -> np.ndarray:
    """Each number spread over all 64 bits, one to one."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(factor: int, n: int) -> np.ndarray:
    out = np.full(n, factor, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


UP, DOWN = _powers(FACTOR, PIECE + 4096), _powers(pow(FACTOR, -1, 2**64), PIECE + 4096)


def hashed_words(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a text begin and their hashes, for bytes that a space cuts into words."""
    n = len(codes)
    up, down = (UP, DOWN) if n <= len(UP) else (_powers(FACTOR, n), _powers(pow(FACTOR, -1, 2**64), n))
    inside = codes != 32
    inside[1:] &= codes[:-1] == 32
    first = np.flatnonzero(inside)
    return first, mixed(np.add.reduceat(BYTE_CODES[codes] * up[:n], first) * down[first]) if len(first) else UP[:0]


def pieces(joined: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """A text in pieces of about ``PIECE`` bytes that end between words: where each begins, and its bytes."""
    low = 0
    while low < len(joined):
        high = joined.find(b" ", low + PIECE) if low + PIECE < len(joined) else len(joined)
        high = len(joined) if high < 0 else high
        yield low, np.frombuffer(joined, np.uint8, high - low, low)
        low = high


def word_hashes(texts: list[bytes | None], table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in order, and how many of them each text has; null has none."""
    texts = [x or b"" for x in texts]
    found, starts = [], []
    for low, codes in pieces(b" ".join(texts).translate(table)):
        first, hashes = hashed_words(codes)
        found.append(hashes)
        starts.append(first + low)
    ends = np.cumsum([len(x) + 1 for x in texts])
    at = np.searchsorted(np.concatenate(starts), ends) if starts else np.zeros(len(texts), np.int64)
    return (np.concatenate(found) if found else np.zeros(0, np.uint64)), np.diff(at, prepend=0)


def shingle_sets(texts: list[bytes | None], size: int, table: bytes = BLANKS) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words has its whole sequence as the only one, one
    without words has none.
    """
    words, counts = word_hashes(texts, table)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    runs = mixed(sum(padded[i:i + len(words)] * SEEDS[i] for i in range(size)))
    out, at = [], 0
    for n in counts.tolist():
        if n >= size:
            own = np.sort(runs[at:at + n - size + 1])
            own = own[np.append(True, own[1:] != own[:-1])]
        else:
            own = mixed((words[at:at + n] * SEEDS[:n]).sum(keepdims=True, dtype=np.uint64) + SEEDS[-n]) if n else words[:0]
        out.append(own)
        at += n
    return out


def portions(lengths: list[int], most: int = 4 * PIECE) -> list[slice]:
    """Neighbouring rows put together up to ``most`` bytes; a longer row stands alone."""
    out, first, total = [], 0, 0
    for i, n in enumerate(lengths):
        if total + n > most and i > first:
            out.append(slice(first, i))
            first, total = i, 0
        total += n
    return [*out, slice(first, len(lengths))] if lengths else []
