"""Re-export the table operators' Bloom filter for use by the corpus operators."""

from churnsift.operators.bloom import BloomFilter

__all__ = ["BloomFilter"]
