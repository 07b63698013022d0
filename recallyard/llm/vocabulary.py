"""A byte-level BPE vocabulary that encodes and decodes by tree reduction.

Encodings form a monoid: joining the encodings of two strings gives the encoding of their
concatenation. A piece of text is therefore encoded by encoding both halves and joining them, which
re-encodes only the tokens near the split. Many pieces are reduced together, one level at a time.

The join relies on this property: a token sequence is the encoding of its bytes if and only if each
adjacent pair is the encoding of its own bytes (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). If re-encoding a window around the split leaves its outer tokens unchanged,
every adjacent pair comes from a valid encoding, so no token outside the window can change.

Encodings are stored as *token marks*: for each byte, the id of the token that starts there, or -1.
"""

import base64
import heapq
from collections.abc import Sequence
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from recallyard.llm.batches import changes, concat_ranges
from recallyard.llm.words import Texts, binary_array, lengths_to_offsets

_LEAF_BYTES = 4
_LEAF_IDS = 1024

# Vectorised merging needs one pass per merge, so longer windows are merged individually with a heap.
_SHORT_WINDOW_BYTES = 48
_NO_MERGE = np.iinfo(np.int32).max


class Vocabulary:
    """Ranked BPE tokens. The adjacent pair that forms the lowest-ranked token is merged first."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")
        self._ranks = ranks
        self._spellings = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(list(ranks), pa.large_binary())
        self._token_ids = np.array(list(ranks.values()))
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])

    def encode(self, pieces: Sequence[str] | pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the token count per piece. Tokens never span pieces."""
        dict_encoded = pa.array(pieces, pa.large_binary()).dictionary_encode()
        marks, offsets = self._reduce(dict_encoded.dictionary)
        token_offsets = lengths_to_offsets(marks >= 0)[offsets]
        piece_idx = dict_encoded.indices.to_numpy()
        counts = np.diff(token_offsets)[piece_idx]
        return (
            marks[marks >= 0][concat_ranges(token_offsets[piece_idx], counts)],
            counts,
        )

    def decode(self, ids: Sequence[int]) -> bytes:
        if len(ids) <= _LEAF_IDS:
            return b"".join(map(self._spellings.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def _reduce(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token marks and the byte offsets of the pieces.

        A piece that exactly matches a token encodes to it, even if no merge sequence produces it.
        """
        texts = Texts.of(pieces)
        data = np.frombuffer(texts.data, np.uint8)
        marks = np.full(len(texts.data), -1, np.int32)
        vocab_idx = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        marks[texts.offsets[:-1][vocab_idx >= 0]] = self._token_ids[
            vocab_idx[vocab_idx >= 0]
        ]

        starts = texts.offsets[:-1][vocab_idx < 0]
        ends = texts.offsets[1:][vocab_idx < 0]
        lefts, rights = _stretches(starts, ends, chunk_size := _LEAF_BYTES)
        marks[concat_ranges(lefts, rights - lefts)] = self._encode_windows(
            data, lefts, rights - lefts
        )
        while (needs_join := ends - starts > chunk_size).any():
            starts = starts[needs_join]
            ends = ends[needs_join]
            lefts, rights = _stretches(starts, ends, 2 * chunk_size)
            splits = lefts + chunk_size
            self._join(
                data, marks, np.array([lefts, splits, rights])[:, splits < rights]
            )
            chunk_size *= 2
        return marks, texts.offsets

    def _join(
        self, data: np.ndarray, marks: np.ndarray, chunk_bounds: np.ndarray
    ) -> None:
        """Join adjacent encoded chunks in place. The rows of `chunk_bounds` are starts, splits and ends."""
        token_bounds = np.append(np.flatnonzero(marks >= 0), len(marks))
        chunk_bounds = lengths_to_offsets(marks >= 0)[chunk_bounds]
        radius = np.ones((2, chunk_bounds.shape[1]), np.int64)
        while chunk_bounds.size:
            left, split, right = chunk_bounds
            first = np.maximum(split - radius[0], left)
            last = np.minimum(split + radius[1], right)
            starts = token_bounds[first]
            lengths = token_bounds[last] - token_bounds[first]
            new_marks = self._encode_windows(data, starts, lengths)

            outer_starts = token_bounds[[first, last - 1]]
            unchanged = (
                new_marks[outer_starts - starts + lengths_to_offsets(lengths)[:-1]]
                == marks[outer_starts]
            )
            stable = unchanged | [first == left, last == right]
            converged = stable.all(axis=0)
            marks[concat_ranges(starts[converged], lengths[converged])] = new_marks[
                np.repeat(converged, lengths)
            ]
            chunk_bounds = chunk_bounds[:, ~converged]
            radius = np.where(stable, radius, 2 * radius)[:, ~converged]

    def _encode_windows(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Encode each window independently and return the concatenated token marks."""
        dict_encoded = binary_array(
            data[concat_ranges(starts, lengths)], lengths
        ).dictionary_encode()
        windows = Texts.of(dict_encoded.dictionary)
        offsets = windows.offsets[:-1]
        sizes = np.diff(windows.offsets)
        is_short = sizes <= _SHORT_WINDOW_BYTES
        marks = self._merge_in_step(windows.data, offsets[is_short], sizes[is_short])
        for offset, size in zip(offsets[~is_short], sizes[~is_short]):
            marks[offset : offset + size] = self._merge_singly(
                windows.data[offset : offset + size]
            )
        return marks[concat_ranges(offsets[dict_encoded.indices.to_numpy()], lengths)]

    @cached_property
    def _merges(self) -> tuple[pd.Index, np.ndarray]:
        """Lookup table from packed id pairs to merged ids. The last id is the fallback for misses."""
        ranks = self._ranks
        pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        return pd.Index(list(pair_ranks), np.int64), np.array(
            [*pair_ranks.values(), _NO_MERGE]
        )

    def _merge_in_step(
        self, data: bytes, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Run vectorised BPE, applying each window's lowest-ranked merge per pass (leftmost on ties)."""
        marks = self._byte_ids[np.frombuffer(data, np.uint8)].astype(np.int32)
        ids = positions = np.empty((lengths.max(initial=0), 0), np.int32)
        merged_ids = ids[1:]
        # Each column is a window, added to the batch once the longer windows shrink to its size.
        for size in range(len(ids), 1, -1):
            new_positions = (np.arange(size)[:, None] + starts[lengths == size]).astype(
                np.int32
            )
            byte_ids = marks[new_positions]
            positions, ids = np.hstack([positions, new_positions]), np.hstack(
                [ids, byte_ids]
            )
            merged_ids = np.hstack(
                [merged_ids, self._merged(byte_ids[:-1], byte_ids[1:])]
            )

            active_idx = np.flatnonzero(merged_ids.min(axis=0) != _NO_MERGE)
            positions, ids, merged_ids = (
                arr.take(active_idx, axis=1) for arr in (positions, ids, merged_ids)
            )
            merge_idx = merged_ids.argmin(axis=0)
            columns = np.arange(len(active_idx))
            marks[positions[merge_idx, columns]] = ids[merge_idx, columns] = merged_ids[
                merge_idx, columns
            ]
            marks[positions[merge_idx + 1, columns]] = -1

            unshifted = np.arange(size - 1)[:, None] <= merge_idx
            positions, ids = (
                np.where(unshifted, arr[:-1], arr[1:]) for arr in (positions, ids)
            )
            merged_ids = np.where(unshifted[1:], merged_ids[:-1], merged_ids[1:])
            for left in (merge_idx - 1, merge_idx):
                valid_idx = np.flatnonzero((left >= 0) & (left < size - 2))
                left = left[valid_idx]
                merged_ids[left, valid_idx] = self._merged(
                    ids[left, valid_idx], ids[left + 1, valid_idx]
                )
        return marks

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair of ids, or `_NO_MERGE`."""
        pairs, merged_ids = self._merges
        pair_idx = pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        return merged_ids[pair_idx].astype(np.int32).reshape(left.shape)

    def _merge_singly(self, window: bytes) -> list[int]:
        size = len(window)
        marks = self._byte_ids[list(window)].tolist()
        end_of = list(range(1, size + 2))
        start_of = list(range(-1, size))
        heap: list[tuple[int, int, int]] = []

        def push_candidate(start: int) -> None:
            if start >= 0 and (end := end_of[end_of[start]]) <= size:
                if (rank := self._ranks.get(window[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, end))

        for start in range(size):
            push_candidate(start)
        while heap:
            rank, start, end = heapq.heappop(heap)
            if marks[start] >= 0 and end_of[middle := end_of[start]] == end:
                marks[start], marks[middle], end_of[start], start_of[end] = (
                    rank,
                    -1,
                    end,
                    start,
                )
                push_candidate(start_of[start])
                push_candidate(start)
        return marks


@lru_cache(maxsize=1)
def load_vocabulary(rank_file_content: bytes) -> Vocabulary:
    """Parse a rank file into a vocabulary, cached per worker for reuse across tasks."""
    lines = map(bytes.split, filter(None, rank_file_content.splitlines()))
    return Vocabulary({base64.b64decode(token): int(rank) for token, rank in lines})


def _stretches(
    starts: np.ndarray, ends: np.ndarray, chunk_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split ranges into chunks of `chunk_size`. The last chunk of each range may be shorter."""
    counts = (ends - starts + chunk_size - 1) // chunk_size
    chunk_starts = np.repeat(starts, counts) + chunk_size * concat_ranges(
        np.zeros_like(counts), counts
    )
    return chunk_starts, np.minimum(chunk_starts + chunk_size, np.repeat(ends, counts))
