"""Hashing words and n-grams of Arrow text columns with numpy, whole blocks at a time.

Every hash depends on the word's bytes only, never on the text's place in a batch, so
equal texts always get equal hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are hashed together up to this many bytes; a longer text is hashed in such pieces.
BLOCK_BYTES = 1 << 20

# ASCII letters and digits and every byte of a non-ASCII character belong to words.
WORD_BYTES = np.zeros(256, dtype=bool)
WORD_BYTES[128:] = True
for _first, _last in ("09", "AZ", "az"):
    WORD_BYTES[ord(_first) : ord(_last) + 1] = True

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int) -> np.ndarray:
    out = np.full(BLOCK_BYTES + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_tables: dict[int, np.ndarray] = {}


def _table(base: int) -> np.ndarray:
    if base not in _tables:
        _tables[base] = _powers(base)
    return _tables[base]


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection for each seed)."""
    out = values ^ np.uint64(seed)
    out = (out ^ (out >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    out = (out ^ (out >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return out ^ (out >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; a null is empty."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    if texts.null_count:
        texts = texts.fill_null("")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    ends = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def _pieces(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Byte ranges of at most a block: several short texts, or part of one long text."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        start = offsets[row]
        if offsets[row + 1] - start > BLOCK_BYTES:
            end = offsets[row + 1]
            while end - start > BLOCK_BYTES:
                breaks = np.flatnonzero(~WORD_BYTES[data[start : start + BLOCK_BYTES]])
                cut = start + (breaks[-1] + 1 if len(breaks) else BLOCK_BYTES)
                yield start, cut
                start = cut
            yield start, end
            row += 1
            continue
        last = max(row + 1, int(np.searchsorted(offsets, start + BLOCK_BYTES, side="right")) - 1)
        yield start, offsets[last]
        row = last


def word_hashes(texts: pa.Array, heads: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the offsets of each row's words among them.

    With `heads`, the result has one line per word length in bytes after the line of whole
    words: the hashes of the words' beginnings of that length (0 for words no longer).
    """
    data, offsets = text_bytes(texts)
    hashes, places = [np.zeros((1 + len(heads), 0), np.uint64)], [np.zeros(0, np.int64)]
    up, down = _table(_BASE), _table(_INVERSE)
    for lo, hi in _pieces(data, offsets):
        if hi == lo:
            continue
        part = data[lo:hi]
        inside = WORD_BYTES[part]
        edges = offsets[np.searchsorted(offsets, lo, side="right") : np.searchsorted(offsets, hi, side="left")] - lo
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        first[edges] = inside[edges]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        last[edges - 1] = inside[edges - 1]
        starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * up[: len(part)], out=sums[1:])
        lines = [mix((sums[stops] - sums[starts]) * down[starts])]
        for head in heads:
            ends = np.minimum(starts + head, stops)
            lines.append(np.where(ends < stops, mix((sums[ends] - sums[starts]) * down[starts], head), np.uint64(0)))
        hashes.append(np.stack(lines))
        places.append(starts + lo)
    found = np.concatenate(hashes, axis=1)
    return found if heads else found[0], np.searchsorted(np.concatenate(places), offsets)


def shingle_hashes(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of `size` words; a shorter text is one run of all its words."""
    words, offsets = word_hashes(texts)
    counts = np.diff(offsets)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out = np.concatenate([[0], np.cumsum(made)])
    runs = np.zeros(len(words), np.uint64)
    for k in range(min(size, len(words))):
        runs[: len(words) - k] += mix(words[k:], k + 1)
    row = np.repeat(np.arange(len(counts)), made)
    runs = runs[offsets[row] + np.arange(out[-1]) - out[row]]
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        places = np.arange(offsets[i], offsets[i + 1])
        runs[out[i]] = np.bitwise_xor.reduce(mix(words[places] * (places - places[0] + 1).astype(np.uint64), size))
    return mix(runs), out
