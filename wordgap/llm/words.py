"""Words, word hashes and shingle hashes of whole Arrow text columns in numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  UTF-8 keeps those six bytes out of every other
character, so texts are split and hashed as bytes, without decoding.

A word's hash is a polynomial over a random value per byte, modulo 2^64,
taken from running sums over a window of text; a final mixing step spreads the
bits.  Memory stays near the window size plus a few numbers per word, however
long one text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
_WINDOW = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 1
_SHINGLE_BASE = np.uint64(0xD1342543DE82EF95)

_IS_WORD = np.ones(256, bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
#: Letters and digits only; every byte of a non-ASCII character counts as a letter.
_IS_PLAIN = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]


class Words(NamedTuple):
    """The words of several texts: row ``i`` has the words ``first[i]:first[i + 1]``.

    ``starts`` and ``ends`` are byte positions in ``data``.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_BASE, _WINDOW + 1)
_INVERSE_POWERS = _powers(pow(_BASE, -1, 1 << 64), _WINDOW + 1)


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the byte offset of each row; nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str,
           size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with at most ``size`` bytes of text, or one row."""
    for batch in batches:
        lengths = batch.column(column).cast(pa.large_string()).fill_null("")
        ends = np.cumsum([0, *map(int, np.diff(text_buffers(lengths)[1]))])
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + size, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def words_of(texts: pa.Array, fold_case: bool = False, plain: bool = False) -> Words:
    """Find and hash the words of each text.

    ``fold_case`` lower-cases A-Z.  With ``plain``, ASCII punctuation separates
    words as white space does.
    """
    data, offsets = text_buffers(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = (_IS_PLAIN if plain else _IS_WORD)[data]
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    # A text that starts right after another one's last word starts a word of its own.
    bounds = offsets[1:-1]
    bounds = bounds[(bounds > 0) & (bounds < len(data))]
    begins[bounds] = inside[1:-1][bounds]
    stops[bounds - 1] = inside[1:-1][bounds - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    first = np.searchsorted(starts, offsets)
    return Words(hash_spans(data, starts, ends, fold_case), starts, ends, first, data)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               fold_case: bool = False) -> np.ndarray:
    """Hash of each span of bytes; the spans follow each other without overlap."""
    table = _FOLDED_VALUES if fold_case else _BYTE_VALUES
    out = np.zeros(len(starts), np.uint64)
    word = 0
    while word < len(starts):
        begin = starts[word]
        stop = int(np.searchsorted(ends, begin + _WINDOW, "right"))
        if stop == word:  # one word longer than the window
            out[word] = _hash_long_word(table, data[begin:ends[word]])
            word += 1
            continue
        part = data[begin:ends[stop - 1]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(table[part] * _POWERS[:len(part)], out=sums[1:])
        a, b = starts[word:stop] - begin, ends[word:stop] - begin
        out[word:stop] = (sums[b] - sums[a]) * _INVERSE_POWERS[a]
        word = stop
    return mix(out + (ends - starts).astype(np.uint64))


def _hash_long_word(table: np.ndarray, word: np.ndarray) -> np.uint64:
    total, scale = 0, 1
    for at in range(0, len(word), _WINDOW):
        part = word[at:at + _WINDOW]
        total += scale * int(np.sum(table[part] * _POWERS[:len(part)], dtype=np.uint64))
        scale = scale * int(_POWERS[_WINDOW]) % (1 << 64)
    return np.uint64(total % (1 << 64))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, one per starting word.

    The caller drops the runs that cross the end of a text.
    """
    count = max(0, len(words) - size + 1)
    out = np.zeros(count, np.uint64)
    for k in range(size):
        out = out * _SHINGLE_BASE + words[k:k + count]
    return mix(out)
