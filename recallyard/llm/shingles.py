"""Word shingles, bottom-k sketches, and pairwise comparison of a bounded set of texts."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa

from recallyard.llm.batches import changes, concat_ranges, mix64
from recallyard.llm.words import WHITE_SPACE, Texts, Words

_COLUMN_BATCH_SIZE = 2048


@dataclass(frozen=True)
class ShingleSimilarity:
    """Near-duplicate matching criteria and the tolerated false negative rate.

    Words are split on ASCII whitespace and have A-Z lower-cased. A text's shingle set contains its
    distinct n-grams of `shingle_words` words; a shorter text forms a single shingle. Two texts are
    near duplicates if the Jaccard similarity of their sets is at least `threshold`. A sketch is
    the `sketch_size` smallest hashes of a set; the probability that sketching misses a given pair
    is at most `miss_chance`. There are no false positives.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 128
    miss_chance: float = 1e-9

    def __post_init__(self):
        if min(self.shingle_words, self.sketch_size) < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Sizes must be positive, and the threshold above 0 and up to 1"
            )

    @cached_property
    def lowest_estimate(self) -> float:
        """Chernoff lower bound on the sketch similarity estimate for a near-duplicate pair."""
        p = min(self.threshold, 0.999)
        for q in np.arange(p, 0.001, -0.001):
            kl_divergence = q * math.log(q / p) + (1 - q) * math.log((1 - q) / (1 - p))
            if self.sketch_size * kl_divergence >= -math.log(self.miss_chance):
                return float(q)
        return 0.0

    def values_to_index(self, set_size: int) -> int:
        """Return the number of sketch values to index for prefix filtering.

        Under any global ordering, a prefix of this length overlaps each near duplicate's sketch.
        """
        matches_fit_sketch = set_size < self.threshold * self.sketch_size
        min_similarity = self.threshold if matches_fit_sketch else self.lowest_estimate
        length = min(set_size, self.sketch_size)
        return length - math.ceil(min_similarity * length - 1e-9) + 1

    def hash_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's shingle set as sorted 64-bit hashes, whose prefix is its sketch."""
        words = Words.of(Texts.of(texts), WHITE_SPACE)
        return self._sets(
            words, words.hashed(), lambda acc, word_hash: mix64(acc) + word_hash
        )

    def exact_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's shingle set as ids that are collision-free within this batch."""
        words = Words.of(Texts.of(texts), WHITE_SPACE)

        def encode_pairs(prefix_ids: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
            pairs = pa.array(prefix_ids.astype(np.int64) << 32 | word_ids)
            return pairs.dictionary_encode().indices.to_numpy()

        return self._sets(words, words.numbered()[0] + 1, encode_pairs)

    def _sets(
        self, words: Words, codes: np.ndarray, combine: Callable
    ) -> list[np.ndarray]:
        """Combine word codes into a sorted shingle set per text, zero-padding short texts."""
        lengths = np.where(
            words.counts > 0, np.maximum(words.counts, self.shingle_words), 0
        )
        starts = np.cumsum(lengths) - lengths
        padded = np.zeros(lengths.sum() + self.shingle_words, codes.dtype)
        padded[concat_ranges(starts, words.counts)] = codes
        shingles = padded
        for offset in range(1, self.shingle_words):
            shingles = combine(shingles[:-1], padded[offset:])
        ends = starts + np.maximum(lengths - self.shingle_words + 1, 0)
        sorted_shingles = (
            np.sort(shingles[start:end]) for start, end in zip(starts, ends)
        )
        return [values[changes(values)] for values in sorted_shingles]

    def links(self, texts: pa.Array, groups: np.ndarray) -> np.ndarray:
        """Return the near-duplicate adjacency matrix, excluding pairs within the same group."""
        sketches = [hashes[: self.sketch_size] for hashes in self.hash_sets(texts)]
        adjacency = self._promising(sketches) & (groups[:, None] != groups)
        candidates = np.flatnonzero(adjacency.any(axis=1))
        if len(candidates):
            sets = self.exact_sets(texts.take(candidates))
            sizes = np.array([len(ids) for ids in sets])
            overlap = _intersection_sizes(sets)
            numer, denom = (
                Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()
            )
            union = sizes[:, None] + sizes - overlap
            adjacency[np.ix_(candidates, candidates)] &= (
                overlap * np.int64(denom) >= union * numer
            )
        return adjacency

    def _promising(self, sketches: list[np.ndarray]) -> np.ndarray:
        """Return a mask of candidate pairs, using similarities estimated from union sketches.

        Up to the lower of their last values, two sketches contain every hash of both sets. These
        hashes are a random sample of the union, and the estimate is the fraction found in both.
        """
        max_hash = np.iinfo(np.uint64).max
        cutoffs = [s[-1] if len(s) == self.sketch_size else max_hash for s in sketches]
        cutoffs = np.array(cutoffs, np.uint64)
        sampled = np.array(
            [s.searchsorted(cutoffs, side="right") for s in sketches], np.int32
        )
        overlap = _intersection_sizes(sketches)
        return (overlap > 0) & (
            overlap >= self.lowest_estimate * (sampled + sampled.T - overlap)
        )


def _intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute intersection sizes between different sets by multiplying incidence matrices."""
    set_indices = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values)
    is_run_start = changes(values[order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    set_indices = set_indices[order[is_shared]]
    columns = np.cumsum(is_run_start[is_shared]) - 1

    width = np.count_nonzero(is_run_start[is_shared])
    counts = np.zeros((len(sets), len(sets)), np.int32)
    for first_col in range(0, width, _COLUMN_BATCH_SIZE):
        start, end = np.searchsorted(
            columns, [first_col, first_col + _COLUMN_BATCH_SIZE]
        )
        incidence = np.zeros(
            (len(sets), min(_COLUMN_BATCH_SIZE, width - first_col)), np.float32
        )
        incidence[set_indices[start:end], columns[start:end] - first_col] = 1
        counts += (incidence @ incidence.T).astype(np.int32)
    return counts


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of an undirected graph with the lowest index in its connected component."""
    labels = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    for node in np.flatnonzero(unvisited):
        frontier = [node] if unvisited[node] else []
        while len(frontier):
            labels[frontier], unvisited[frontier] = node, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return labels
