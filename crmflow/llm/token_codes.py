"""Directly addressable codes for token ids.

Each id is cut into chunks of eight bits, lowest first.  Level 0 holds the
first chunk of every id, level 1 the second chunk of those ids that need one,
and so on.  A bitmap per level marks the ids that go on in the next level,
and a directory of running bit counts turns an id's place in one level into
its place in the next.  Any id, or any range of ids, is read by a few
look-ups; nothing before it is decoded.

Layout, little-endian: ``<u4`` number of levels, then ``<u8`` entries of each
level, then per level its chunks, its bitmap padded to whole blocks, and one
``<u8`` count per block.  The last level has chunks only.
"""

from __future__ import annotations

import numpy as np

CHUNK_BITS = 8
BLOCK_BITS = 512


def pack_ids(ids: np.ndarray) -> bytes:
    """Encode an array of non-negative integers below 2**32."""
    rest = np.asarray(ids, dtype=np.uint32)
    sizes, parts = [], []
    while True:
        sizes.append(len(rest))
        parts.append((rest & 0xFF).astype(np.uint8).tobytes())
        rest = rest >> CHUNK_BITS
        more = rest > 0
        if not more.any():
            break
        bits = np.zeros(-(-len(more) // BLOCK_BITS) * BLOCK_BITS, dtype=bool)
        bits[: len(more)] = more
        counts = bits.reshape(-1, BLOCK_BITS).sum(axis=1, dtype=np.uint64)
        parts.append(np.packbits(bits, bitorder="little").tobytes())
        parts.append((np.cumsum(counts, dtype=np.uint64) - counts).astype("<u8").tobytes())
        rest = rest[more]
    return b"".join([np.array([len(sizes)], "<u4").tobytes(), np.array(sizes, "<u8").tobytes(), *parts])


class PackedIds:
    """Random access to ids written by :func:`pack_ids`."""

    def __init__(self, data: bytes):
        n_levels = int(np.frombuffer(data, "<u4", 1)[0])
        sizes = np.frombuffer(data, "<u8", n_levels, 4).astype(int).tolist()
        at = 4 + 8 * n_levels
        self.levels = []
        for level, size in enumerate(sizes):
            chunks = np.frombuffer(data, np.uint8, size, at)
            at += size
            bitmap = ranks = None
            if level + 1 < n_levels:
                blocks = -(-size // BLOCK_BITS)
                bitmap = np.frombuffer(data, np.uint8, blocks * BLOCK_BITS // 8, at)
                at += len(bitmap)
                ranks = np.frombuffer(data, "<u8", blocks, at)
                at += 8 * blocks
            self.levels.append((chunks, bitmap, ranks))

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, i: int) -> int:
        return int(self.read(i, i + 1)[0])

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``."""
        return self._read(0, start, stop)

    def _read(self, level: int, start: int, stop: int) -> np.ndarray:
        chunks, bitmap, ranks = self.levels[level]
        ids = chunks[start:stop].astype(np.uint32)
        if bitmap is None or stop <= start:
            return ids
        more = self._bits(bitmap, start, stop)
        block = start // BLOCK_BITS
        first = int(ranks[block]) + int(self._bits(bitmap, block * BLOCK_BITS, start).sum())
        ids[more] |= self._read(level + 1, first, first + int(more.sum())) << CHUNK_BITS
        return ids

    @staticmethod
    def _bits(bitmap: np.ndarray, start: int, stop: int) -> np.ndarray:
        bits = np.unpackbits(bitmap[start // 8 : -(-stop // 8)], bitorder="little")
        return bits[start % 8 : start % 8 + stop - start].astype(bool)
