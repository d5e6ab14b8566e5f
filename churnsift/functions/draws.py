"""Deterministic random values derived from a seed and a row key.

``rand(seed)`` changes with the partitioning and when a task is retried on reordered input.
Hashing the key gives stable results in both cases.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, get, lit, pmod, shiftrightunsigned, xxhash64

MANTISSA_BITS = 53


@dataclass(frozen=True, eq=False)
class KeyedRandom:
    """Generates deterministic random values per ``key``. Named streams are independent."""

    key: Column
    seed: int

    def bits(self, stream_name: str) -> Column:
        """Return 64 random bits as a bigint."""
        return xxhash64(lit(f"{self.seed}:{stream_name}"), self.key)

    def chance(self, stream_name: str, probability: float) -> Column:
        """Return a boolean column that is true with the given probability."""
        if not 0 <= probability <= 1:
            raise ValueError(f"a probability lies from 0 to 1: {probability}")
        uniform = shiftrightunsigned(self.bits(stream_name), 64 - MANTISSA_BITS)
        return uniform < int(probability * 2**MANTISSA_BITS)

    def integer(self, stream_name: str, low: int, high: int) -> Column:
        """Return a uniform random integer from ``low`` to ``high`` inclusive."""
        return pmod(self.bits(stream_name), lit(high - low + 1)) + low

    def choice(self, stream_name: str, values: Sequence[Any]) -> Column:
        """Sample uniformly from ``values``. List a value twice to double its weight."""
        index = self.integer(stream_name, 0, len(values) - 1).cast("int")
        return get(array(*map(lit, values)), index)
