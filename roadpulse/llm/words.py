"""Vectorised word hashing over Arrow string columns.

Python string objects are never made: word borders and 64-bit word hashes are computed with
numpy on the UTF-8 bytes of a whole batch, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_SPACES = b" \t\n\x0b\x0c\r"


def byte_set(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


#: Words are runs of anything but ASCII white space.
NON_SPACE = ~byte_set(_SPACES)
#: Words are runs of ASCII letters and digits and of all non-ASCII characters.
ALPHANUMERIC = byte_set(bytes(b for b in range(256) if b >= 128 or chr(b).isalnum()))


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base & (2**64 - 1), np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def of(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < count:
            self.up = _powers(_BASE, count)
            self.down = _powers(pow(_BASE, -1, 2**64), count)
        return self.up, self.down


_POWERS = _Powers()


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``count`` powers of the hash base and of its inverse modulo 2**64."""
    return _POWERS.of(count)


def _letters() -> np.ndarray:
    """A 64-bit value for each byte; A-Z share those of a-z."""
    values = mixed(np.arange(1, 257, dtype=np.uint64))
    values[65:91] = values[97:123]
    return values


_LETTERS = _letters()


def letter_values() -> np.ndarray:
    """The 64-bit value of each byte in hashes of texts; A-Z count as a-z."""
    return _LETTERS


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, bytes) of a string column; null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return offsets - offsets[0], data[offsets[0]:offsets[-1]]


def _blocks(data: np.ndarray, in_word: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut positions about BLOCK bytes apart, never inside a word."""
    at = 0
    while at < len(data):
        end = min(at + BLOCK, len(data))
        while end < len(data):
            gaps = np.flatnonzero(~in_word[data[end:end + BLOCK]])
            if len(gaps):
                end += int(gaps[0])
                break
            end = min(end + BLOCK, len(data))
        yield at, end
        at = end


def hash_words(texts: pa.Array, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a string column, in order, and each text's first word.

    Words are maximal runs of bytes in ``in_word``; A-Z count as a-z. The words of text i are
    ``hashes[firsts[i]:firsts[i + 1]]``. Null and empty texts have none.
    """
    offsets, data = utf8(texts)
    all_starts, all_hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    letters = np.where(in_word, _LETTERS, np.uint64(0))
    for at, end in _blocks(data, in_word):
        block = data[at:end]
        inside = in_word[block]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        borders = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, end)] - at
        begins[borders] = inside[borders]
        starts = np.flatnonzero(begins)
        if not len(starts):
            continue
        up, down = _POWERS.of(len(block))
        sums = np.add.reduceat(letters[block] * up[:len(block)], starts)
        all_starts.append(starts + at)
        all_hashes.append(mixed(sums * down[starts]))
    return np.concatenate(all_hashes), np.searchsorted(np.concatenate(all_starts), offsets)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; they start at each word but the last few."""
    count = max(0, len(hashes) - size + 1)
    out = np.zeros(count, np.uint64)
    for k in range(size):
        out = (out ^ hashes[k:k + count]) * np.uint64(_BASE)
        out ^= out >> np.uint64(29)
    return out


def slices(batch: pa.RecordBatch, text: str, most: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``most`` bytes of text, or one row."""
    offsets, _ = utf8(batch.column(text))
    at = 0
    while at < len(batch):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
        yield batch.slice(at, end - at)
        at = end
