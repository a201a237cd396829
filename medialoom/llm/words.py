"""Word and shingle hashes of whole texts, computed with numpy inside tasks."""

from __future__ import annotations

import numpy as np

#: Lower-cases A-Z and turns the blanks 0x09-0x0D into spaces, byte by byte. Bytes of other
#: characters stay, so UTF-8 text keeps its characters.
FOLD = bytes(32 if 9 <= b <= 13 else b + 32 if 65 <= b <= 90 else b for b in range(256))
#: As FOLD, and every ASCII character but letters and digits becomes a space.
FOLD_PUNCTUATION = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in FOLD)
SHINGLE_WORDS = 5
#: Bytes hashed at a time, so that a very long text needs little memory.
PIECE = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_tables: dict[int, np.ndarray] = {}


def _powers(base: int, size: int) -> np.ndarray:
    """base ** 0 .. base ** (size - 1), modulo 2 ** 64."""
    table = _tables.get(base)
    if table is None or len(table) < size:
        table = np.full(max(2 * size, 1 << 16), base, dtype=np.uint64)
        table[0] = 1
        table = _tables[base] = np.multiply.accumulate(table)
    return table[:size]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits; distinct values stay distinct."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(32)
    return h


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def _piece_hashes(data: np.ndarray, stem: int | None = None) -> np.ndarray:
    """Hash of each word: its bytes as a polynomial, from differences of running sums."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.not_equal(data, 32, out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if stem:
        ends = np.minimum(ends, starts + stem)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(data * _powers(_BASE, len(data)), out=sums[1:])
    hashes = sums[ends]
    hashes -= sums[starts]
    hashes *= _powers(_INVERSE, len(data))[starts]
    return mix(hashes)


def word_hashes(text: str | None, fold: bytes = FOLD, stem: int | None = None) -> np.ndarray:
    """64-bit hash of each word of the text, in order; words are what spaces separate after `fold`.

    With `stem`, only the first so many bytes of a word count.
    """
    folded = (text or "").encode("utf-8", "surrogatepass").translate(fold)
    found, at = [], 0
    while at < len(folded):
        end = folded.find(b" ", at + PIECE)
        end = len(folded) if end < 0 else end
        found.append(_piece_hashes(np.frombuffer(folded, np.uint8, end - at, at), stem))
        at = end
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of `size` words; fewer words count as one run, none as no run."""
    if not len(words):
        return words
    size = min(size, len(words))
    runs = len(words) - size + 1
    total = np.full(runs, size, dtype=np.uint64)
    for k in range(size):
        total += words[k : k + runs] * np.uint64(_BASE * (2 * k + 3) % 2**64)
    return mix(total)


def shingle_set(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the text's word shingles."""
    return sorted_distinct(window_hashes(word_hashes(text), size))
