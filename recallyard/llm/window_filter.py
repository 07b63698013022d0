"""A Bloom filter of word n-grams, used to rule out texts that contain none of them."""

from collections.abc import Collection, Iterator

import numpy as np

from recallyard.llm.batches import mix64
from recallyard.llm.words import Words

# Each text needs one lookup per word, so the false positive rate per lookup must be very low.
_NUM_PROBES = 8


class WindowFilter:
    """An n-gram Bloom filter of `size` bytes. Overfilling adds false positives, never false negatives."""

    def __init__(self, size: int):
        self._bytes = np.zeros(size, np.uint8)
        self._lengths: set[int] = set()

    def add(self, words: Words, lengths: np.ndarray) -> None:
        """Add every n-gram of `lengths[i]` words from each text i."""
        distinct_lengths = set(lengths.tolist())
        self._lengths |= distinct_lengths
        for length, text_idx, hashes in _iter_window_hashes(words, distinct_lengths):
            hashes = hashes[lengths[text_idx] == length]
            for _ in range(_NUM_PROBES):
                hashes = mix64(hashes)
                np.bitwise_or.at(self._bytes, *self._places(hashes))

    def suspects(self, words: Words) -> np.ndarray:
        """Return a mask of the texts that may contain an n-gram in the filter."""
        is_candidate = np.zeros(len(words.counts), bool)
        for _, text_idx, hashes in _iter_window_hashes(words, self._lengths):
            for _ in range(_NUM_PROBES):
                hashes = mix64(hashes)
                byte_idx, bit_masks = self._places(hashes)
                is_set = self._bytes[byte_idx] & bit_masks > 0
                text_idx = text_idx[is_set]
                hashes = hashes[is_set]
            is_candidate[text_idx] = True
        return is_candidate

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        byte_idx = ((hashes >> 3) % len(self._bytes)).astype(np.int64)
        return byte_idx, 1 << (hashes & 7).astype(np.uint8)


def _iter_window_hashes(
    words: Words, lengths: Collection[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each length with the text indices and hashes of all n-grams of that length."""
    text_idx = words.owners
    hashes = word_hashes = words.hashed()
    for length in range(1, max(lengths, default=0) + 1):
        if length in lengths:
            valid_starts = np.flatnonzero(
                text_idx[: len(hashes)] == text_idx[length - 1 :]
            )
            yield length, text_idx[valid_starts], hashes[valid_starts]
        hashes = mix64(hashes[:-1]) + word_hashes[length:]
