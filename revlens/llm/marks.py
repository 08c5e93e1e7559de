"""A fixed number of marks that tell which keys may belong to a set of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 26


class Marks:
    """2**BITS marks; a key of the set always has its mark, others have one only by chance."""

    def __init__(self, keys: DataFrame):
        """``keys`` holds 64-bit keys in its first column; no more than 2**BITS bits reach the driver."""
        place = F.col(keys.columns[0]).bitwiseAND((1 << BITS) - 1) + 1
        bits = keys.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
        self.bits = np.zeros(1 << (BITS - 3), np.uint8)
        for r in bits.collect():
            self.bits[(r["part"] - 1) * len(r["bits"]):r["part"] * len(r["bits"])] = np.frombuffer(r["bits"], np.uint8)

    def has(self, keys: np.ndarray) -> np.ndarray:
        """Whether each of the unsigned ``keys`` may be in the set."""
        place = keys & np.uint64((1 << BITS) - 1)
        return (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

    def any(self) -> bool:
        return bool(self.bits.any())
