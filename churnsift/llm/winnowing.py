"""Winnowing (Schleimer, Wilkerson and Aiken, 2003) over arrays of words."""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    least,
    lit,
    sequence,
    size,
    when,
    xxhash64,
)

# Longer k-grams would be rarer still, but leave fewer to a window and so select more of them.
MAX_NGRAM_SIZE = 5
# The low bits of a hash give way to its position, so that a plain minimum finds both, and prefers
# the leftmost of equal k-grams.
POSITION_MASK = 2**16 - 1


@dataclass(frozen=True)
class Winnowing:
    """Fingerprints such that texts with ``span`` words in a row in common share one inside them."""

    span: int

    @property
    def gram(self) -> int:
        """How many words are hashed together."""
        return min(self.span, MAX_NGRAM_SIZE)

    @property
    def window(self) -> int:
        """How many consecutive k-grams compete; they cover ``span`` words."""
        return self.span - self.gram + 1

    def with_minima(self, texts: DataFrame) -> DataFrame:
        """Slide the window over the column ``words``, giving one row per block of windows.

        A block starts at word ``block``, counted from 1. ``minima`` tells for each of its windows
        how many words further on the k-gram of minimum hash starts. The last windows of the last
        block may run over the end.

        A block's work has a fixed size and so compiles to plain code, which is several times faster
        than the interpreted lambdas of ``transform``.
        """
        last = size("words") - self.span + 1
        blocks = when(last >= 1, sequence(lit(1), last, lit(self.window)))
        grams = 2 * self.window - 1
        word_hashes = self._word_hashes(col("block"), grams + self.gram - 1)
        hashes = {f"hash_{step}": value for step, value in enumerate(word_hashes)}
        ranks = {}
        for step in range(grams):
            gram = self._gram_hash(map(col, list(hashes)[step : step + self.gram]))
            ranks[f"rank_{step}"] = gram.bitwiseAND(~POSITION_MASK).bitwiseOR(step)
        # Every window holds the middle k-gram, so its minimum is that of two runs out from there.
        middle = self.window - 1
        ranked = list(map(col, ranks))
        leftwards, rightwards = (
            list(accumulate(ranked[middle::way], least)) for way in (-1, 1)
        )
        minima = [
            least(*halves).bitwiseAND(POSITION_MASK).cast("int")
            for halves in zip(reversed(leftwards), rightwards)
        ]
        return (
            texts.withColumn("block", explode(blocks))
            .withColumns(hashes)
            .withColumns(ranks)
            .select(*texts.columns, "block", array(*minima).alias("minima"))
        )

    def fingerprint(self, position: Column) -> Column:
        """The hash of the k-gram of ``words`` at a position. Those of different spans differ."""
        return self._gram_hash(self._word_hashes(position, self.gram))

    def _gram_hash(self, word_hashes: Iterable[Column]) -> Column:
        return xxhash64(lit(self.span), *word_hashes)

    @staticmethod
    def _word_hashes(position: Column, count: int) -> list[Column]:
        return [xxhash64(get("words", position + (n - 1))) for n in range(count)]
