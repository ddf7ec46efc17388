"""A set of fingerprints that is small however many there are."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Marks:
    """A set of 64-bit fingerprints as a table of bits.

    A fingerprint that was added is always found. Others may be found too,
    the more the fuller the table is, so use it only to choose what to look at
    first or to leave out what can't matter. A table more than a quarter full
    is built again in the next of SIZES; the last size is kept however full.
    """

    SIZES = (1 << 26, 1 << 30)

    def __init__(self, fingerprints: DataFrame, sizes: tuple[int, ...] = SIZES):
        """``fingerprints`` has a bigint column ``hash``. ``sizes`` are powers of two from 2^15 on.

        An eighth as many bytes as the table has bits reach the Spark driver.
        """
        for self.size in sizes:
            self._table = self._filled(fingerprints, self.size)
            if int(np.bitwise_count(self._table).sum(dtype=np.int64)) * 4 <= self.size:
                break

    @staticmethod
    def _filled(fingerprints: DataFrame, size: int) -> np.ndarray:
        bit = F.pmod("hash", F.lit(size)) + 1
        parts = fingerprints.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")
        )
        table = np.zeros(size // 8, np.uint8)
        for part, bits in parts.collect():
            table[(part - 1) * 4096 : part * 4096] = np.frombuffer(bytes(bits), np.uint8)
        return table

    def found(self, fingerprints: np.ndarray) -> np.ndarray:
        bits = fingerprints & np.uint64(self.size - 1)
        return (self._table[(bits >> np.uint64(3)).astype(np.int64)] >> (bits & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
