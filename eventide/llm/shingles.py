"""Hashed word shingles of whole texts, computed for many texts at once.

Words are runs of anything but ASCII white space, compared with A-Z in lower
case. A text's set holds one 64-bit hash for each distinct run of ``width``
words; a text of fewer words has one hash for its whole word sequence, and a
text without words an empty set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

_RANDOM = np.random.default_rng(20240607)
_BYTE_VALUE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[32, *range(9, 14)]] = False
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: dict[str, np.ndarray] = {}


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A well-spread 64-bit permutation of the values, another for each seed."""
    x = values ^ np.uint64((seed * 0xD1B54A32D192ED03 + 0x8CB92BA72F3D8DD7) & (2**64 - 1))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(length: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < length:
        size = max(length, SLICE_BYTES + (1 << 18))
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def _slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts' bytes and their offsets, a few megabytes of texts at a time."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One hash per word, and where each text's words start in that list."""
    word = _IS_WORD[data]
    opens, closes = word.copy(), word.copy()
    opens[1:] &= ~word[:-1]
    closes[:-1] &= ~word[1:]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    opens[heads] = word[heads]
    tails = heads[1:] - 1
    closes[tails] = word[tails]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes)
    up, down = _power_table(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up[: len(data)], out=total[1:])
    return mix((total[end + 1] - total[start]) * down[start], 1), np.searchsorted(start, offsets)


def shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text (null: empty)."""
    for data, offsets in _slices(texts):
        if not len(data):
            yield from (np.empty(0, np.uint64) for _ in range(len(offsets) - 1))
            continue
        words, firsts = _word_hashes(data, offsets)
        runs = np.zeros(max(len(words) - width + 1, 0), dtype=np.uint64)
        for k in range(width):
            runs = (runs + words[k : k + len(runs)]) * _BASE
        runs = mix(runs, 2)
        for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
            if b - a >= width:
                own = np.sort(runs[a : b - width + 1])
                yield own[np.concatenate(([True], own[1:] != own[:-1]))]
            elif b > a:
                whole = np.uint64(b - a)
                with np.errstate(over="ignore"):
                    for w in words[a:b]:
                        whole = (whole + w) * _BASE
                yield mix(np.array([whole], dtype=np.uint64), 3)
            else:
                yield np.empty(0, np.uint64)


def set_digest(tokens: np.ndarray) -> int:
    """A signed 64-bit digest that equal sets share; 0 for the empty set."""
    if not len(tokens):
        return 0
    value = int(mix(np.array([np.add.reduce(mix(tokens, 4)) ^ np.uint64(len(tokens))], dtype=np.uint64), 5)[0])
    return value - (1 << 64) if value >> 63 else value or 1
