"""Static range asymmetric numeral system for token ids, with NumPy.

Many interleaved lanes share one frequency table: lane ``j`` holds the symbols
at positions ``j``, ``j + lanes``, ... of a block, so each step codes a whole row
of symbols at once. A block can be entered at its checkpoints, which hold the
state of every lane and the place in the stream of words.
"""

from __future__ import annotations

import zlib

import numpy as np

LANES = 1024
STEPS = 256  # rows of symbols between two checkpoints
SCALE = 20  # frequencies sum to 2 ** SCALE
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_SHIFT = np.uint64(SCALE)
_LIMIT = np.uint64(63 - SCALE)
_MASK = np.uint64((1 << SCALE) - 1)
_LISTED = 1 << 22  # ids below it are looked up in a list of places, others are searched


class Table:
    """Frequencies of the symbols that occur, scaled to a power of two."""

    def __init__(self, symbols: np.ndarray, freqs: np.ndarray):
        self.symbols, self.freqs = symbols.astype("<u4"), freqs.astype("<u4")
        self._f = freqs.astype(np.uint64)
        self._c = np.cumsum(self._f) - self._f

    @classmethod
    def of(cls, ids: np.ndarray) -> Table:
        symbols, counts = np.unique(ids, return_counts=True)
        if len(symbols) > 1 << (SCALE - 1):
            raise ValueError(f"more than {1 << (SCALE - 1)} different ids in one table")
        freqs = np.maximum(1, counts * (1 << SCALE) // max(1, len(ids)))
        left = (1 << SCALE) - int(freqs.sum())
        for i in np.argsort(-freqs, kind="stable"):
            if left >= 0:
                freqs[i] += left
                break
            take = min(-left, int(freqs[i]) // 2)
            freqs[i] -= take
            left += take
        return cls(symbols, freqs)

    def places(self, ids: np.ndarray) -> np.ndarray:
        """The place of each id among the symbols."""
        if not len(ids) or self.symbols[-1] >= _LISTED:
            return np.searchsorted(self.symbols, ids)
        places = np.zeros(int(self.symbols[-1]) + 1, np.uint32)
        places[self.symbols] = np.arange(len(self.symbols), dtype=np.uint32)
        return places[ids]


def encode(ids: np.ndarray, table: Table) -> list[dict]:
    """The segments of a block, first to last. Each is decodable by itself:
    ``n`` ids, the lanes' ``states``, the stream of ``words`` and the ``crc32``
    of the ids."""
    index = table.places(ids)
    segments = []
    for start in range(0, len(ids), LANES * STEPS):
        part = index[start : start + LANES * STEPS]
        x = np.full(LANES, _LOW)
        words = []
        for row in range((len(part) - 1) // LANES, -1, -1):
            s = part[row * LANES : (row + 1) * LANES]
            f, y = table._f[s], x[: len(s)]
            full = y >= f << _LIMIT
            words.append(y[full].astype("<u4"))
            y = np.where(full, y >> _WORD, y)
            q = y // f
            x[: len(s)] = (q << _SHIFT) + (y - q * f) + table._c[s]
        segments.append(
            {
                "n": len(part),
                "states": x.astype("<u8").tobytes(),
                "words": b"".join(w.tobytes() for w in reversed(words)),
                "crc32": zlib.crc32(ids[start : start + LANES * STEPS].astype("<u4").tobytes()),
            }
        )
    return segments


class Decoder:
    """Decodes segments that share a table."""

    def __init__(self, table: Table):
        self._table = table
        self._slots = np.repeat(np.arange(len(table.symbols), dtype=np.uint32), table.freqs)

    def decode(self, segment: dict) -> np.ndarray:
        """The ids of one segment; raises ValueError if the checksum differs."""
        t, n = self._table, segment["n"]
        x = np.frombuffer(segment["states"], "<u8").astype(np.uint64)
        words = np.frombuffer(segment["words"], "<u4").astype(np.uint64)
        out, at = np.empty(n, np.uint32), 0
        for start in range(0, n, LANES):
            y = x[: min(LANES, n - start)]
            slot = y & _MASK
            s = self._slots[slot]
            out[start : start + len(y)] = s
            y = t._f[s] * (y >> _SHIFT) + slot - t._c[s]
            low = np.flatnonzero(y < _LOW)
            y[low] = (y[low] << _WORD) | words[at : at + len(low)]
            at += len(low)
            x[: len(y)] = y
        ids = t.symbols[out]
        # Each lane ends in the state in which the encoder began.
        if (x != _LOW).any() or zlib.crc32(ids.tobytes()) != segment["crc32"]:
            raise ValueError("checksum of a token segment differs")
        return ids
