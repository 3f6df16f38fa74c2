"""Words of whole texts as 64-bit hashes, computed with numpy a block of texts at a time.

Words are runs of anything but space, tab, line feed, vertical tab, form feed and carriage
return; A-Z count as a-z.  A null text has no words.  Two different words share a hash with
a chance of about 1 in 2**64, so counts and sets of hashes stand for counts and sets of words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

BLOCK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    codes[65:91] = codes[97:123]
    codes[9:14] = 0
    codes[32] = 0
    return codes


_CODES = _byte_codes()
_IS_WORD = _CODES != 0


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_BASE, BLOCK_BYTES + 4096)
_INVERSE_POWERS = _powers(_BASE_INVERSE, BLOCK_BYTES + 4096)


def outline(encoded: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Some UTF-8 texts as one run of bytes, where its words start, and the index where each
    text's words begin (one more entry than texts)."""
    raw = np.frombuffer(b"\n" + b"\n".join(encoded) + b"\n", dtype=np.uint8)
    word = _IS_WORD[raw]
    starts = np.flatnonzero(word[1:] & ~word[:-1]) + 1
    bounds = np.zeros(len(encoded) + 1, dtype=np.int64)
    np.cumsum([len(x) + 1 for x in encoded], out=bounds[1:])
    return raw, starts, np.searchsorted(starts, bounds + 1)


def hash_words(raw: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The hashes of the words that start at ``starts``."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    if len(raw) <= len(_POWERS):
        powers, inverse = _POWERS[:len(raw)], _INVERSE_POWERS
    else:
        powers, inverse = _powers(_BASE, len(raw)), _powers(_BASE_INVERSE, len(raw))
    return mix(np.add.reduceat(_CODES[raw] * powers, starts) * inverse[starts])


def word_ends(raw: np.ndarray) -> np.ndarray:
    """Where the words end, exclusive."""
    word = _IS_WORD[raw]
    return np.flatnonzero(word[:-1] & ~word[1:]) + 1


def hash_block(encoded: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of some UTF-8 texts, in order, and the index where each text's words start
    (one more entry than texts)."""
    raw, starts, first = outline(encoded)
    return hash_words(raw, starts), first


def blocks(texts: Sequence[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of texts as UTF-8, each of about ``BLOCK_BYTES`` (a longer text stands alone), with
    the index of the first."""
    begin, size, held = 0, 0, []
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "replace")
        if held and size + len(data) + len(held) > BLOCK_BYTES:
            yield begin, held
            begin, size, held = i, 0, []
        held.append(data)
        size += len(data)
    if held:
        yield begin, held


def word_hashes(texts: Sequence[str | None]) -> Iterator[np.ndarray]:
    """The word hashes of each text, in order."""
    for _, held in blocks(texts):
        hashes, first = hash_block(held)
        for i in range(len(held)):
            yield hashes[first[i]:first[i + 1]]
