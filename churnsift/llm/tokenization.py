"""Token ids for whole columns of text, from a vocabulary file of the ``tokenizers`` library."""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from churnsift.llm.arrays import from_lists, lengths_to_offsets, to_lists
from churnsift.llm.tasks import Batches, split_batches_by_bytes

TOKEN_DTYPE = np.dtype("<u4")
TEXT_BYTES_AT_ONCE = 2**22
TOKENIZER_BATCH_BYTES = 2**15
REMEMBERED_WORDS = 1_000_000
# Made-up text with each kind of white space, next to letters, digits, marks and punctuation.
_WHITESPACE_TEST_TEXT = " It's  12\t3,\r\n'll \u0301e\x0bΟΔΟΣ\x0cσ. . 日本 語\n\nend "


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's definition, and the id that ends every document.

    The definition travels with the tasks, so executors need no copy of the file.
    """

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, path: str, end_id: int) -> "Vocabulary":
        """Load a ``tokenizer.json``."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def highest_id(self) -> int:
        """The largest id that a document can hold."""
        return max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )

    def encode(
        self, batches: Batches
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Turn batches of ``doc_id`` and ``text`` into doc ids, their token ids, and their counts.

        Texts are encoded whole and without special tokens, then given the end id. Null is empty.
        """
        encoder = _get_encoder(self.definition)
        for batch in split_batches_by_bytes(batches, "text", TEXT_BYTES_AT_ONCE):
            ids, offsets = encoder.encode(batch["text"].cast(pa.string()).fill_null(""))
            yield batch["doc_id"], np.insert(ids, offsets[1:], self.end_id), np.diff(
                offsets
            ) + 1


class _Encoder:
    """A tokenizer that encodes each distinct word only once, if its ids ignore white space.

    Such a tokenizer gives a text the ids of its words, one after the other. Looking them up is
    several times faster than encoding running text. Other tokenizers get the whole texts.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known_words = pa.array([], pa.string())
        self.known_ids = pa.array([], pa.list_(pa.uint32()))
        whole = self._encode_each(pa.array([_WHITESPACE_TEST_TEXT])).flatten()
        self.by_word = (
            whole
            == self._encode_each(pa.array(_WHITESPACE_TEST_TEXT.split())).flatten()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self.by_word:
            return from_lists(self._encode_each(texts))
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        ids, word_offsets = from_lists(
            self._look_up(coded.dictionary).take(coded.indices)
        )
        return ids, word_offsets[words.offsets.to_numpy()]

    def _look_up(self, words: pa.Array) -> pa.Array:
        """The ids of distinct words. Common words turn up early, so the first ones are kept."""
        found = pc.index_in(self.known_words, words).fill_null(-1).to_numpy()
        slots = np.full(len(words), -1)
        slots[found[found >= 0]] = np.flatnonzero(found >= 0)
        unknown = np.flatnonzero(slots < 0)
        slots[unknown] = len(self.known_words) + np.arange(len(unknown))
        new_words = words.take(unknown)
        ids = pa.concat_arrays([self.known_ids, self._encode_each(new_words)])
        if len(self.known_words) < REMEMBERED_WORDS:
            self.known_words, self.known_ids = (
                pa.concat_arrays([self.known_words, new_words]),
                ids,
            )
        return ids.take(slots)

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        parts = [pa.array([], pa.list_(pa.uint32()))]
        batch = pa.record_batch({"text": texts})
        for part in split_batches_by_bytes([batch], "text", TOKENIZER_BATCH_BYTES):
            strings = part["text"].to_pylist()
            encodings = self.tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            ids = np.fromiter(
                chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_DTYPE
            )
            parts.append(
                to_lists(
                    ids, lengths_to_offsets(np.fromiter(map(len, encodings), np.int64))
                )
            )
        return pa.concat_arrays(parts)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    # A task has one core; the library would otherwise start a thread for each of the machine's.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _Encoder(definition)
