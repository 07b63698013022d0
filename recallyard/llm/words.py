"""Flat array representations of texts and words that avoid creating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 texts, where text i is `data[offsets[i]:offsets[i + 1]]`."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build from an Arrow column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
            offsets - offsets[0],
        )

    def holds(self, byte_values: bytes) -> np.ndarray:
        """Return a mask of the bytes that are in `byte_values`."""
        lookup_table = np.zeros(256, np.uint8)
        lookup_table[np.frombuffer(byte_values, np.uint8)] = 1
        return np.frombuffer(self.data.translate(lookup_table.tobytes()), bool)


@dataclass(frozen=True)
class Words:
    """ASCII-lowercased words, where the words of text i are `values[offsets[i]:offsets[i + 1]]`.

    `starts` and `ends` are each word's byte offsets in the concatenated texts.
    """

    values: pa.Array
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: Texts, separators: bytes) -> "Words":
        in_word = ~texts.holds(separators)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        values = binary_array(
            texts.data.lower().translate(None, separators), ends - starts
        )
        return cls(values, np.searchsorted(starts, texts.offsets), starts, ends)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def numbered_by(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's index in `vocabulary`, or -1 for out-of-vocabulary words."""
        return (
            pc.index_in(self.values, vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning the indices and the dictionary."""
        encoded = self.values.dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary

    def hashed(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is deterministic across tasks."""
        word_ids, vocabulary = self.numbered()
        word_bytes = vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxh3_64_intdigest, word_bytes), np.uint64, len(vocabulary)
        )[word_ids]

    def pairs(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and packed key of each bigram of in-vocabulary words within a text."""
        is_bigram_end = np.zeros(len(word_ids) + 1, bool)
        is_bigram_end[1:-1] = (word_ids[:-1] >= 0) & (word_ids[1:] >= 0)
        is_bigram_end[self.offsets] = False
        bigram_starts = np.flatnonzero(is_bigram_end) - 1
        return (
            bigram_starts,
            word_ids[bigram_starts] << 32 | word_ids[bigram_starts + 1],
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def binary_array(data: bytes | np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow array that splits `data` into consecutive values of the given lengths."""
    buffers = [None, pa.py_buffer(lengths_to_offsets(lengths)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)
