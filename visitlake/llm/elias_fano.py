"""Elias-Fano coding of ascending numbers: compact, searchable without decoding, and able to live in a mapped file."""

from __future__ import annotations

import numpy as np


class EliasFano:
    """An ascending sequence of unsigned 64-bit numbers.

    The lower bytes of each number are stored as they are. The upper parts are
    a bit string with a one for each number and a zero for each step of the
    upper part, so that the numbers with a given upper part lie between two zeros.
    """

    def __init__(self, values: np.ndarray):
        values = values.astype(np.uint64)
        self.size = len(values)
        top = int(values[-1]) if self.size else 0
        self.width = min(7, max(0, (top // max(1, self.size)).bit_length() // 8))  # bytes
        upper = (values >> np.uint64(8 * self.width)).astype(np.int64)
        self.steps = int(upper[-1]) + 1 if self.size else 1
        bits = np.zeros(-(-(self.size + self.steps + 1) // 64) * 64, np.uint8)
        bits[upper + np.arange(self.size)] = 1
        self.bits = np.packbits(bits, bitorder="little").view("<u8")
        self.lower = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : self.width])
        self._count()

    def _count(self) -> None:
        self.zeros = np.concatenate(([0], np.cumsum(64 - np.bitwise_count(self.bits).astype(np.int64))))

    def _low(self, at: np.ndarray) -> np.ndarray:
        out = np.zeros((len(at), 8), np.uint8)
        out[:, : self.width] = self.lower[at]
        return out.view("<u8").ravel()

    def _start(self, upper: np.ndarray) -> np.ndarray:
        """How many numbers have a smaller upper part: the ones before that many zeros."""
        nth = np.maximum(upper - 1, 0)
        word = np.searchsorted(self.zeros, nth, "right") - 1
        left, gaps = nth - self.zeros[word], ~self.bits[word]
        at = np.zeros(len(nth), np.int64)
        for half in (32, 16, 8, 4, 2, 1):  # the place of that zero within its word
            below = np.bitwise_count((gaps >> at.astype(np.uint64)) & np.uint64((1 << half) - 1)).astype(np.int64)
            step = below <= left
            left -= np.where(step, below, 0)
            at += np.where(step, half, 0)
        return np.where(upper > 0, word * 64 + at + 1 - upper, 0)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value in the sequence, or -1."""
        values = values.astype(np.uint64)
        found = np.full(len(values), -1, np.int64)
        upper = (values >> np.uint64(8 * self.width)).astype(np.int64)
        asked = np.flatnonzero(upper < self.steps)
        if not self.size or not len(asked):
            return found
        low, high = self._start(upper[asked]), self._start(upper[asked] + 1)
        end, wanted = high.copy(), values[asked] & np.uint64((1 << 8 * self.width) - 1)
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            less = self._low(middle) < wanted[open_]
            low[open_] = np.where(less, middle + 1, low[open_])
            high[open_] = np.where(less, high[open_], middle)
        inside = np.flatnonzero(low < end)
        inside = inside[self._low(low[inside]) == wanted[inside]]
        found[asked[inside]] = low[inside]
        return found

    def decode(self) -> np.ndarray:
        """All numbers."""
        ones = np.flatnonzero(np.unpackbits(self.bits.view(np.uint8), bitorder="little"))[: self.size]
        upper = (ones - np.arange(self.size)).astype(np.uint64)
        return (upper << np.uint64(8 * self.width)) | self._low(np.arange(self.size))

    def to_bytes(self) -> bytes:
        head = np.array([self.size, self.width, self.steps, len(self.bits)], "<i8")
        return head.tobytes() + self.bits.tobytes() + self.lower.tobytes()

    @classmethod
    def from_buffer(cls, data: bytes | np.ndarray) -> EliasFano:
        """Read what ``to_bytes`` wrote, without copying it."""
        self = cls.__new__(cls)
        raw = np.frombuffer(data, np.uint8) if isinstance(data, bytes) else data
        self.size, self.width, self.steps, words = map(int, raw[:32].view("<i8"))
        self.bits = raw[32 : 32 + 8 * words].view("<u8")
        self.lower = raw[32 + 8 * words :][: self.size * self.width].reshape(self.size, self.width)
        self._count()
        return self
