"""A wavelet matrix: a token sequence as bit planes that can be searched without unpacking it.

Plane by plane, from the highest bit of the ids to the lowest, the tokens whose
bit is 0 move before those whose bit is 1, each in their old order. Counting the
ones before a position (rank) and finding the n-th one or zero (select) follow
tokens through the planes: to read a token anywhere, to count a token in a range,
and to list where it occurs.
"""

from __future__ import annotations

import struct
from functools import cached_property

import numpy as np
import zstandard

MAGIC = b"WVM1"


class Plane:
    """A row of bits with rank and select."""

    def __init__(self, packed: bytes | np.ndarray, size: int):
        self.size = size
        self.packed = np.frombuffer(packed, np.uint8)

    @classmethod
    def of(cls, bits: np.ndarray) -> Plane:
        packed = np.packbits(bits, bitorder="little")
        return cls(np.pad(packed, (0, -len(packed) % 8 + 8)), len(bits))

    def bits(self) -> np.ndarray:
        return np.unpackbits(self.packed, count=self.size, bitorder="little").view(bool)

    @cached_property
    def words(self) -> np.ndarray:
        return self.packed.view("<u8")

    @cached_property
    def before(self) -> np.ndarray:
        """Ones before each 64-bit word."""
        return np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    @property
    def zeros(self) -> int:
        return self.size - int(self.before[-1])

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.packed[at >> 3] >> (at & 7).astype(np.uint8)) & 1

    def ones_before(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)

    def find(self, bit: int, nth: np.ndarray) -> np.ndarray:
        """Positions of the nth (from 0) ones or zeros."""
        before = self.before if bit else np.arange(len(self.before)) * 64 - self.before
        word = np.searchsorted(before, nth, "right") - 1
        bits = np.unpackbits(self.words[word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little") == bit
        return word * 64 + np.argmax(np.cumsum(bits, axis=1) > (nth - before[word])[:, None], axis=1)


class WaveletMatrix:
    def __init__(self, size: int, planes: list[Plane]):
        self.size, self.planes = size, planes

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        """From unsigned ids; there are as many planes as the largest id has bits."""
        width = int(ids.max()).bit_length() if len(ids) else 0
        rest, planes = ids.astype(np.uint16 if width <= 16 else np.uint32), []
        for level in reversed(range(width)):
            bits = rest & rest.dtype.type(1 << level) != 0
            planes.append(Plane.of(bits))
            rest = np.concatenate([np.compress(~bits, rest), np.compress(bits, rest)])
        return cls(len(ids), planes)

    def to_bytes(self) -> bytes:
        compress = zstandard.ZstdCompressor(level=1).compress
        parts = [compress(p.packed.tobytes()) for p in self.planes]
        return b"".join([MAGIC, struct.pack("<QI", self.size, len(parts)), *(struct.pack("<Q", len(p)) for p in parts), *parts])

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        if data[:4] != MAGIC:
            raise ValueError("not a wavelet matrix")
        size, count = struct.unpack_from("<QI", data, 4)
        lengths = struct.unpack_from(f"<{count}Q", data, 16)
        ends = 16 + 8 * count + np.cumsum(lengths, dtype=np.int64)
        decompress = zstandard.ZstdDecompressor().decompress
        return cls(size, [Plane(decompress(data[e - n:e]), size) for n, e in zip(lengths, ends)])

    def decode(self) -> np.ndarray:
        """All ids: the moves of :meth:`build` undone from the last plane to the first."""
        ids = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level, plane in enumerate(reversed(self.planes)):
            bits, moved = plane.bits(), ids
            ids = np.empty_like(moved)
            zeros, ones = np.flatnonzero(~bits), np.flatnonzero(bits)
            ids[zeros] = moved[:len(zeros)]
            ids[ones] = moved[len(zeros):] | moved.dtype.type(1 << level)
        return ids.astype("<u4")

    def access(self, at: np.ndarray) -> np.ndarray:
        """The ids at some positions."""
        at, ids = np.asarray(at, np.int64), np.zeros(len(at), np.int64)
        for plane in self.planes:
            bits, ones = plane.get(at), plane.ones_before(at)
            ids = ids << 1 | bits
            at = np.where(bits, plane.zeros + ones, at - ones)
        return ids

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` in [start, end) lie after the last plane."""
        if token < 0 or token >> len(self.planes):
            return 0, 0
        for level, plane in zip(reversed(range(len(self.planes))), self.planes):
            edge = np.array([start, end])
            ones = plane.ones_before(edge)
            start, end = (plane.zeros + ones if token >> level & 1 else edge - ones).tolist()
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often ``token`` occurs in [start, end)."""
        low, high = self._range(token, start, self.size if end is None else end)
        return high - low

    def occurrences(self, token: int) -> np.ndarray:
        """The positions of ``token``, ascending."""
        low, high = self._range(token, 0, self.size)
        at = np.arange(low, high)
        for level, plane in enumerate(reversed(self.planes)):
            bit = token >> level & 1
            at = plane.find(bit, at - plane.zeros if bit else at)
        return at
