"""Sets of word shingles as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np

WORDS = 5
_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
#: A random odd number for each byte value.
_BYTES = np.random.default_rng(20).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Powers of the step, for the places in a word; longer words are hashed on in further rounds of these.
_PLACES = np.multiply.accumulate(np.full(4096, _STEP))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of the hashes over all bits."""
    h = (h ^ h >> np.uint64(33)) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ h >> np.uint64(33)) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ h >> np.uint64(33)


def word_hashes(text: str) -> np.ndarray:
    """A hash of each word of ``text``, with A-Z in lower case; words end at ASCII white space."""
    data = np.frombuffer(text.encode("utf-8", "replace").lower(), np.uint8)
    ink = ~_WHITE[data]
    starts = np.flatnonzero(ink & ~np.concatenate(([False], ink[:-1])))
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    values = _BYTES[data[starts[0]:]] * _PLACES[place % len(_PLACES)]
    if lengths.max() > len(_PLACES):
        # Only the places that go on; the hash of a word must not depend on the other words of the text.
        far = place >= len(_PLACES)
        values[far] = mix(values[far] + (place[far] // len(_PLACES)).astype(np.uint64))
    values[~ink[starts[0]:]] = 0
    return mix(np.add.reduceat(values, starts - starts[0]))


def shingle_set(text: str | None, words: int = WORDS) -> np.ndarray:
    """The distinct shingles of ``words`` words, sorted. A shorter text is one shingle; one without words has none."""
    h = word_hashes(text or "")
    if not len(h):
        return h
    n = max(len(h) - words + 1, 1)
    out = h[:n]
    for k in range(1, min(words, len(h))):
        out = out * _STEP + h[k:k + n]
        out ^= out >> np.uint64(29)
    return np.unique(mix(out))
