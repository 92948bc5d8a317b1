"""Vectorised word hashing over Arrow text batches, shared by the document operators.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return.  All of those are single ASCII bytes, so words are found on the UTF-8 bytes.
Every function works on a whole Arrow batch with numpy; no Python loop runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_U64 = np.uint64
_MULTIPLIER = _U64(0x9E3779B97F4A7C15)
_ODD = _U64(0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: nearby inputs give unrelated outputs."""
    v = values.copy()
    v ^= v >> _U64(32)
    v *= _ODD
    v ^= v >> _U64(32)
    v *= _ODD
    v ^= v >> _U64(32)
    return v


def byte_set(chars: bytes) -> np.ndarray:
    """A 256-entry table that is true for the given bytes."""
    table = np.zeros(256, dtype=bool)
    table[list(chars)] = True
    return table


EXACT = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)
SPACE = byte_set(b"\t\n\v\f\r ")

# A-Z read as a-z.
FOLDED = EXACT.copy()
FOLDED[65:91] = EXACT[97:123]

# A-Z read as a-z and every digit as 0; punctuation separates words.
LOOSE = FOLDED.copy()
LOOSE[48:58] = EXACT[48]
SPACE_OR_PUNCTUATION = SPACE | byte_set(bytes(range(33, 48)) + bytes(range(58, 65)) + bytes(range(91, 97)) + bytes(range(123, 127)))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text array and its n + 1 row offsets; a null row has no bytes."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``limit`` text bytes, so working memory follows the text, not the row count."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for start, stop in zip(cuts, cuts[1:]):
            yield batch.slice(start, stop - start)


_INVERSE = _U64(pow(int(_MULTIPLIER), -1, 1 << 64))
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the multiplier and of its inverse modulo 2**64, kept between calls."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_MULTIPLIER, _INVERSE)):
            factors = np.full(n + n // 4, base, dtype=np.uint64)
            factors[0] = 1
            _powers[k] = np.multiply.accumulate(factors)
    return _powers[0][:n], _powers[1][:n]


def _polynomials(weights: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Hash of each run of weights that begins at ``first``; it doesn't depend on where the run stands."""
    up, down = powers(len(weights))
    return mix(np.add.reduceat(weights * up, first) * down[first])


def word_hashes(raw: np.ndarray, offsets: np.ndarray, values: np.ndarray = FOLDED,
                separators: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every run of non-separator bytes, and the n + 1 offsets of each row's runs."""
    first, _, rows = word_spans(raw, offsets, separators)
    if not len(first):
        return np.zeros(0, dtype=np.uint64), rows
    return _polynomials(np.where(separators, _U64(0), values)[raw], first), rows


def word_spans(raw: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every run of non-separator bytes, and the n + 1 offsets of each row's runs."""
    inside = np.zeros(len(raw) + 2, dtype=bool)
    inside[1:-1] = ~separators[raw]
    change = inside[1:] != inside[:-1]
    # A run that goes on across the border of two rows ends and begins there.
    borders = np.unique(offsets)
    joined = borders[inside[borders] & inside[borders + 1]]
    bounds = np.flatnonzero(change)
    if len(joined):
        bounds = np.sort(np.concatenate([bounds, joined, joined]))
    first = bounds[::2]
    return first, bounds[1::2], np.searchsorted(first, offsets).astype(np.int64)


def sequence_hashes(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One 64-bit hash of each row's whole run of hashes; 0 for an empty row."""
    out = np.zeros(len(offsets) - 1, dtype=np.uint64)
    filled = np.flatnonzero(np.diff(offsets))
    if len(filled):
        out[filled] = _polynomials(values, offsets[:-1][filled])
    return out


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` neighbouring words, wherever it stands and whatever rows it crosses."""
    if len(words) < width:
        return np.zeros(0, dtype=np.uint64)
    up, down = powers(len(words))
    sums = np.append(_U64(0), np.cumsum(words * up))
    return mix((sums[width:] - sums[:-width]) * down[:len(words) - width + 1])


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sorted hashes of each row's runs of ``width`` words, and their n + 1 offsets.

    A row with fewer words has its whole sequence as one shingle; a row without words has none.
    """
    counts = np.diff(offsets)
    n = np.where(counts >= width, counts - width + 1, counts > 0)
    ends = np.append(0, np.cumsum(n))
    total = np.zeros(len(words), dtype=np.uint64)
    for k in range(width):
        total[:len(words) - k] += words[k:] * powers(width + 1)[0][k + 1]
    short = np.flatnonzero((counts > 0) & (counts < width))
    total[offsets[:-1][short]] = sequence_hashes(words, offsets)[short]
    # The last width - 1 words of a row begin no shingle of it.
    begins = np.ones(len(words), dtype=bool)
    for k in range(1, width):
        last = offsets[1:] - k
        begins[last[last > offsets[:-1]]] = False
    total = mix(total[begins])
    for start, stop in zip(ends[:-1].tolist(), ends[1:].tolist()):
        total[start:stop].sort()
    new = np.ones(len(total), dtype=bool)
    new[1:] = total[1:] != total[:-1]
    new[ends[:-1][n > 0]] = True
    return total[new], np.append(0, np.cumsum(new))[ends]
