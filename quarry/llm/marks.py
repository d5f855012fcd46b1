"""A bitmap of hashes that every task can hold: which of them were seen, up to chance agreements.

It has one bit for each possible value of a hash's first 27 bits, 16 MB in all, however many hashes are marked. Use it to
leave out rows early; what passes still has to be checked exactly.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the whole map, and of the blocks that Spark puts together.
MAP_BITS, BLOCK_BITS = 27, 15


def slots(hashes: np.ndarray) -> np.ndarray:
    """The bit of each unsigned 64-bit hash."""
    return (hashes >> np.uint64(64 - MAP_BITS)).astype(np.int64)


def marked(bitmap: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (bitmap[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)


def opened(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), np.uint8)


def slot_of(digest: Column) -> Column:
    """The bit of a signed 64-bit hash, as ``slots`` gives it."""
    return F.shiftrightunsigned(digest, 64 - MAP_BITS)


def packed_map(rows: DataFrame, slot: Column) -> bytes:
    """The compressed bitmap of all slots in ``rows``; the driver receives 16 MB at most."""
    place = slot.cast("long")
    blocks = (rows.groupBy(F.shiftright(place, BLOCK_BITS).alias("block"))
              .agg(F.bitmap_construct_agg(place.bitwiseAND((1 << BLOCK_BITS) - 1)).alias("bits")).collect())
    whole = bytearray(1 << MAP_BITS - 3)
    for block, bits in blocks:
        start = block << BLOCK_BITS - 3
        whole[start:start + len(bits)] = bits
    return zlib.compress(whole, 1)
