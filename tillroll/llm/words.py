"""Word and shingle hashes of whole Arrow string columns, computed with numpy.

A column's texts lie one after the other in one UTF-8 buffer, so words of all
texts of a batch are found and hashed together; the cost per text is small
even for millions of short texts, and a very long text is worked off in pieces.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C13
_SHINGLE = 0xD6E8FEB86659FD93


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWER = _powers(_BASE, PIECE_BYTES + 1)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64), PIECE_BYTES + 1)
_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def byte_table(is_word) -> np.ndarray:
    """Hash code per byte, equal for A-Z and a-z; 0 where the byte ends a word."""
    codes = _CODES.copy()
    codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    codes[[b for b in range(256) if not is_word(b)]] = 0
    return codes


#: Words of digits, letters and everything beyond ASCII.
ALPHANUMERIC = byte_table(lambda b: b >= 0x80 or chr(b).isalnum())
#: Words of everything but white space.
UNSPACED = byte_table(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads each 64-bit number over all its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of a column: their hashes, and where each text's words begin."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts (null: empty)."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def in_slices(batches, column: str, slice_bytes: int = 4 * PIECE_BYTES):
    """Cuts record batches so that the texts of `column` in a slice have about `slice_bytes` at most, or are one text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        first = 0
        while first < batch.num_rows:
            limit = slice_bytes + (ends[first - 1] if first else 0)
            last = max(first + 1, int(np.searchsorted(ends, limit, "right")))
            yield batch.slice(first, last - first)
            first = last


def find_words(texts: pa.Array, table: np.ndarray) -> Words:
    """Hashes all words of a string column; A-Z count as a-z."""
    data, offsets = text_bytes(texts)
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    hashes, starts, ends = [], [], []
    at = 0
    while at < len(data):
        end = min(at + PIECE_BYTES, len(data))
        codes = table[data[at:end]]
        if end < len(data):
            # cut between words; a word longer than a piece begins one and is hashed part by part
            cuts = np.flatnonzero((codes == 0) | first[at + 1 : end + 1])
            end = at + 1 + int(cuts[-1]) if len(cuts) else end
            codes = codes[: end - at]
        inside = codes != 0
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1] | first[at + 1 : end]
        closes[:-1] &= ~inside[1:] | first[at + 1 : end]
        begin, stop = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes * _POWER[: end - at], dtype=np.uint64)))
        found = mix((total[stop] - total[begin]) * _INVERSE[begin])
        begin, stop = begin + at, stop + at
        if ends and len(begin) and begin[0] == at == ends[-1][-1] and not first[at]:
            hashes[-1][-1:] = mix(hashes[-1][-1:] + found[:1])
            ends[-1][-1] = stop[0]
            found, begin, stop = found[1:], begin[1:], stop[1:]
        if len(begin):
            hashes.append(found)
            starts.append(begin)
            ends.append(stop)
        at = end
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    starts = join(starts, np.int64)
    return Words(join(hashes, np.uint64), np.searchsorted(starts, offsets), starts, join(ends, np.int64))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of `size` consecutive words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, size, np.uint64)
    for i in range(size):
        total = total * np.uint64(_SHINGLE) + hashes[i : i + n]
    return mix(total)


def shingle_sets(words: Words, size: int):
    """Each text's distinct shingles, sorted; a text with fewer words is one shingle."""
    every = windows(words.hashes, size)
    for begin, end in zip(words.bounds[:-1], words.bounds[1:], strict=True):
        if end - begin >= size:
            yield np.unique(every[begin : end - size + 1])
        else:
            yield windows(words.hashes[begin:end], max(1, end - begin))
