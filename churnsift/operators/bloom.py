"""A DataFrame-backed blocked Bloom filter (Putze, Sanders and Singler, 2007) in pure Spark SQL."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, shiftrightunsigned

from churnsift.functions.labels import category_bitmask
from churnsift.sources.scratch import materialize

# A hash's low bits select its cell (block). The 6-bit field at each offset selects a bit to set.
BIT_SHIFTS = (40, 46, 52, 58)


class BloomFilter:
    """A Bloom filter over a column of 64-bit hashes, in at most ``2 ** cell_bits`` 64-bit rows.

    The size bound holds for any number of hashes, so the filter can always be broadcast. The false
    positive rate is about 1 in 10,000 at one hash per cell, and 1 in 200 at four.
    """

    def __init__(self, hashes: DataFrame, hash_col: str, cell_bits: int) -> None:
        value = col(hash_col)
        masks = (
            category_bitmask(shiftrightunsigned(value, shift) % 64)
            for shift in BIT_SHIFTS
        )
        self.cell = value.bitwiseAND(2**cell_bits - 1)
        self.bits = reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
        self.cells = materialize(
            hashes.groupBy(self.cell.alias("_cell")).agg(
                bit_or(self.bits).alias("_bits")
            )
        )

    def sift(self, df: DataFrame) -> DataFrame:
        """Return matching rows, including false positives, without a shuffle. Drops null hashes."""
        # A semi join would be pushed below the projection, recomputing the hash at each reference.
        return df.join(broadcast(self.cells), self._fits()).drop("_cell", "_bits")

    def rest(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows that `sift` drops, without a shuffle."""
        joined = df.join(broadcast(self.cells), self._fits(), "left")
        return joined.filter(col("_cell").isNull()).drop("_cell", "_bits")

    def _fits(self) -> Column:
        return (self.cell == col("_cell")) & (
            col("_bits").bitwiseAND(self.bits) == self.bits
        )
