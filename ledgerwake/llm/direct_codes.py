"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for a block of token ids.

Each id is replaced by its frequency rank within the block, so common tokens get small codes, and
each code is split into one-byte chunks. Level 0 holds the lowest chunk of every code, level 1 the
next chunk of the codes that need one, and so on. Each level has a bitmap of continuation bits, and
a code's position on the next level is the number of set bits before it. The rank directory stores
that count for every 512th position, giving constant-time random access to any token.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

CODES_TYPE = "struct<symbols: binary, levels: array<struct<chunks: binary, bitmap: binary, ranks: binary>>>"
_WORDS_PER_RANK_ENTRY = 8


class Level(NamedTuple):
    """The serialized buffers of one level. The last level has no bitmap or ranks."""

    chunks: bytes
    bitmap: bytes = b""
    ranks: bytes = b""

    def follow(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the codes that continue, and their positions on the next level."""
        groups = np.frombuffer(self.bitmap, "<u8").reshape(-1, _WORDS_PER_RANK_ENTRY)
        entry, word_index = np.divmod(positions // 64, _WORDS_PER_RANK_ENTRY)
        word = groups[entry, word_index]
        bit = np.uint64(1) << (positions % 64).astype(np.uint64)
        prefix_mask = np.arange(_WORDS_PER_RANK_ENTRY) < word_index[:, None]
        ranks = (np.bitwise_count(groups[entry]) * prefix_mask).sum(
            axis=1, dtype=np.int64
        )
        ranks += np.frombuffer(self.ranks, "<u4")[entry] + np.bitwise_count(
            word & (bit - 1)
        )
        continues = word & bit > 0
        return continues, ranks[continues]


class Codes(NamedTuple):
    """An encoded block. ``symbols`` holds the token id of each code as little-endian uint32."""

    symbols: bytes
    levels: list[Level]

    @classmethod
    def pack(cls, ids: np.ndarray) -> "Codes":
        dict_encoded = pa.array(ids).dictionary_encode()
        indices = dict_encoded.indices.to_numpy()
        by_frequency = np.argsort(-np.bincount(indices), kind="stable")
        codes = np.argsort(by_frequency).astype(np.uint32)[indices]
        levels = []
        while (continues := codes > 255).any():
            bitmap = np.packbits(continues, bitorder="little")
            bitmap = np.pad(bitmap, (0, -len(bitmap) % (8 * _WORDS_PER_RANK_ENTRY)))
            popcounts = (
                np.bitwise_count(bitmap.view("<u8"))
                .reshape(-1, _WORDS_PER_RANK_ENTRY)
                .sum(axis=1)
            )
            ranks = (np.cumsum(popcounts) - popcounts).astype("<u4")
            levels.append(
                Level(codes.astype("u1").tobytes(), bitmap.tobytes(), ranks.tobytes())
            )
            codes = codes[continues] >> 8
        symbols = dict_encoded.dictionary.to_numpy()[by_frequency].astype("<u4")
        return cls(symbols.tobytes(), [*levels, Level(codes.astype("u1").tobytes())])

    @classmethod
    def from_row(cls, row: dict) -> "Codes":
        return cls(row["symbols"], [Level(**level) for level in row["levels"]])

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at the given positions without decoding the rest of the block."""
        codes = np.zeros(len(positions), np.uint32)
        pending = np.arange(len(positions))
        for depth, level in enumerate(self.levels):
            chunks = np.frombuffer(level.chunks, np.uint8)[positions]
            codes[pending] |= chunks.astype(np.uint32) << 8 * depth
            if level.bitmap:
                continues, positions = level.follow(positions)
                pending = pending[continues]
        return np.frombuffer(self.symbols, "<u4")[codes]

    def unpack(self) -> np.ndarray:
        """Decode all token ids in order. A full decode does not need the rank directory."""
        codes = np.frombuffer(self.levels[-1].chunks, np.uint8).astype(np.uint32)
        for level in reversed(self.levels[:-1]):
            high_bits = codes
            codes = np.frombuffer(level.chunks, np.uint8).astype(np.uint32)
            continues = np.unpackbits(
                np.frombuffer(level.bitmap, np.uint8), bitorder="little"
            )
            codes[np.flatnonzero(continues.view(bool))] |= high_bits << 8
        return np.frombuffer(self.symbols, "<u4")[codes]
