"""Words of many texts at once, as 64-bit hashes in NumPy arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def byte_classes(kept: bytes) -> np.ndarray:
    """A table that lower-cases A-Z and maps every byte that is neither in
    ``kept`` nor part of a character beyond ASCII to 0."""
    table = np.zeros(256, np.uint8)
    table[128:] = np.arange(128, 256)
    table[list(kept)] = list(kept)
    table[ord("A") : ord("Z") + 1] = table[ord("a") : ord("z") + 1]
    return table


LETTERS_AND_DIGITS = byte_classes(b"0123456789abcdefghijklmnopqrstuvwxyz")


@dataclass
class Words:
    """Words in order: ``text`` is the index of the text each stands in."""

    text: np.ndarray
    hash: np.ndarray
    per_text: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each text begins, with the
    total as the last entry. A null is an empty text."""
    column = column.cast(pa.large_string()) if not pa.types.is_large_string(column.type) else column
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if len(at) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def batches_of(column: pa.Array, size: int = 8_000_000):
    """Consecutive (start, end) row ranges of about ``size`` bytes of text."""
    _, at = text_bytes(column)
    start = 0
    while start < len(column):
        end = max(start + 1, int(np.searchsorted(at, at[start] + size, "right")) - 1)
        yield start, min(end, len(column))
        start = end


def words_of(column: pa.Array, classes: np.ndarray = LETTERS_AND_DIGITS) -> Words:
    """Split whole texts at the bytes that ``classes`` maps to 0."""
    data, at = text_bytes(column)
    n = len(data)
    low = np.zeros(n + 8, np.uint8)
    low[:n] = classes[data]
    inside = low[:n] != 0
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edge = at[(at > 0) & (at < n)]
    begins[edge] = inside[edge]
    ends[edge - 1] = inside[edge - 1]
    first = np.flatnonzero(begins)
    length = np.flatnonzero(ends) + 1 - first
    return Words(
        np.searchsorted(at, first, "right") - 1,
        hash_slices(low, first, length),
        np.diff(np.searchsorted(first, at)),
    )


def hash_slices(padded: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Hash the slices of ``padded``, which has 8 spare bytes at its end, eight
    bytes a step."""
    eights = np.ndarray((len(padded) - 7,), "<u8", buffer=padded, strides=(1,))
    out = length.astype(np.uint64)
    todo, done = np.arange(len(first)), 0
    while len(todo):
        left = np.minimum(length[todo] - done, 8).astype(np.uint64)
        part = eights[first[todo] + done] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - np.uint64(8) * left))
        h = (out[todo] ^ part) * np.uint64(0x9E3779B97F4A7C15)
        out[todo] = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        done += 8
        todo = todo[length[todo] > done]
    return out ^ (out >> np.uint64(32))
