"""Remove substrings that occur in an earlier document, using a distributed sparse suffix array.

A *window* is any `min_bytes` consecutive bytes of a document. Its *anchor* is its minimiser: a
position in its first half determined only by the window's content, so equal windows have the same
anchor offset. Adjacent windows usually share an anchor, so only the suffixes at anchors need to be
sorted. This sampling does not miss any duplicates.

1. Count the half-window hashes at the anchors to find suffixes that may match another document.
2. Each block sorts these candidates, resolves duplicates among its own documents, and shuffles the
   rest to the shards as front-coded runs. Each suffix includes the few bytes that precede it.
3. Each shard merges its runs with a loser tree to build its partition of the suffix and LCP arrays.
   Duplicate windows are identified from these arrays; equality is never decided by hash.
4. Shuffle the duplicate spans back to their source blocks and remove them.

A very frequent half window is a hot key that would overload its shard. To avoid skew, each window
around it is sorted as a separate suffix and partitioned by the hash of the full window.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from recallyard.llm.batches import changes, concat_ranges, mix64
from recallyard.llm.blocks import (
    EMPTY_MESSAGES,
    MESSAGE_SCHEMA,
    Block,
    BlockedCorpus,
    SharedHashCounter,
    ShuffleChannel,
    BlockConfig,
)
from recallyard.llm.suffix_runs import (
    common_prefix_lengths,
    front_encode,
    merge_runs,
    sort_order,
)
from recallyard.llm.words import Texts, binary_array

# A suffix represents the windows that start between `near` and `far` bytes before its `position`.
_SUFFIX_DTYPE = np.dtype(
    [
        ("position", np.int32),
        ("near", np.int16),
        ("far", np.int16),
        ("row", np.int32),
        ("hash", np.uint64),
        ("crowded", bool),
    ]
)
_MAX_WINDOW_BYTES = 10_000
_WINDOW_BATCH_SIZE = 1 << 16
_RUN_BYTES = 8 << 20
_PADDING_BYTE = 0xFF

# Sentinel origin for confirmed duplicates, whose status does not depend on other windows.
_CERTAIN = -1


def drop_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    crowd: int = 4096,
    sizing: BlockConfig = BlockConfig(),
) -> DataFrame:
    """Remove every window of `min_bytes` bytes that also occurs in a document with a smaller id.

    Adds `n_bytes`, `removed_spans` (maximal spans as end-exclusive UTF-8 byte offsets) and
    `kept_bytes`, which is binary because a span boundary may split a character. Duplicates are
    detected on the original input and never cross document boundaries. Texts shorter than
    `min_bytes` are unchanged. Rows with the same id are not deduplicated against each other, and
    null ids sort last.

    A half window that occurs more than `crowd` times is distributed across shards to avoid skew.
    Neither `crowd` nor `sizing` affects the result.
    """
    if not 2 <= min_bytes <= _MAX_WINDOW_BYTES:
        raise ValueError(f"min_bytes must be from 2 to {_MAX_WINDOW_BYTES}")
    blocks = BlockedCorpus(docs, sizing)
    run_channel = blocks.channel(
        origin=pa.int32(),
        opens_run=pa.bool_(),
        shared=pa.int16(),
        tail=pa.binary(),
        lead=pa.binary(min_bytes - min_bytes // 2),
        doc_id=pa.int64(),
        position=pa.int32(),
        near=pa.int16(),
        far=pa.int16(),
    )
    span_channel = blocks.channel(
        start=pa.int32(), windows=pa.int16(), origin=pa.int32()
    )
    sorter = _SuffixSort(
        min_bytes, crowd, SharedHashCounter(blocks), run_channel, span_channel
    )

    hash_counts = sorter.census.take(blocks, sorter.anchor_hashes)
    shards = run_channel.deliver(
        blocks.revisit(hash_counts, sorter.sorted_runs, MESSAGE_SCHEMA)
    )
    duplicates_df = shards.applyInArrow(
        lambda key, messages: sorter.repeats(key[0].as_py(), messages), MESSAGE_SCHEMA
    )
    added_schema = "n_bytes bigint, removed_spans array<struct<start: int, end: int>>, kept_bytes binary"
    return blocks.annotate(
        span_channel.deliver(duplicates_df), sorter.cut, added_schema
    )


class _BlockWindows:
    """Sliding byte windows over the texts of one block."""

    def __init__(self, block: Block, width: int):
        texts = Texts.of(block.rows["text"])
        self.width = width
        self.half = width // 2
        self.reach = width - width // 2
        self._offsets = texts.offsets
        self._bytes = np.frombuffer(
            bytes(self.reach) + texts.data + bytes(width + 8), np.uint8
        )
        self._eights = np.ndarray(
            len(texts.data) + width, "<u8", self._bytes, self.reach, (1,)
        )

    def hashes(self, positions: np.ndarray, length: int) -> np.ndarray:
        hashes = np.zeros(len(positions), np.uint64)
        for offset in range(0, length, 8):
            unused_bits = 8 * max(0, offset + 8 - length)
            hashes = mix64(hashes + (self._eights[positions + offset] << unused_bits))
        return hashes

    def anchored_suffixes(self) -> np.ndarray:
        size = int(self._offsets[-1])
        batches = [
            self._anchors(start, min(_WINDOW_BATCH_SIZE, size - start))
            for start in range(0, size, _WINDOW_BATCH_SIZE)
        ]
        return np.concatenate([np.zeros(0, _SUFFIX_DTYPE), *batches])

    def one_per_window(self, suffixes: np.ndarray) -> np.ndarray:
        """Expand the suffixes into one suffix at the start of each window they represent."""
        counts = suffixes["far"].astype(np.int64) - suffixes["near"] + 1
        expanded = np.zeros(counts.sum(), _SUFFIX_DTYPE)
        expanded["position"] = concat_ranges(
            suffixes["position"] - suffixes["far"], counts
        )
        expanded["row"] = np.repeat(suffixes["row"], counts)
        expanded["hash"] = self.hashes(expanded["position"], self.width)
        return expanded

    def contents(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's window bytes from the anchor onward and its reversed left context."""
        context = sliding_window_view(self._bytes, self.reach + self.width)[
            suffixes["position"]
        ]
        offsets = np.arange(-self.reach, self.width, dtype=np.int16)
        context[offsets < -suffixes["far"][:, None]] = _PADDING_BYTE
        context[offsets >= self.width - suffixes["near"][:, None]] = _PADDING_BYTE
        return context[:, self.reach :], context[:, self.reach - 1 :: -1]

    def _anchors(self, start: int, count: int) -> np.ndarray:
        """Find the anchored suffixes of `count` windows from `start`, using a sliding hash minimum."""
        position_mask = np.uint64(2 * _WINDOW_BATCH_SIZE - 1)
        prefixes = self._eights[start : start + count + self.reach] << 8 * max(
            0, 8 - self.half
        )
        minimisers = mix64(prefixes) & ~position_mask | np.arange(
            len(prefixes), dtype=np.uint64
        )
        covered = 1
        while step := min(covered, self.reach + 1 - covered):
            minimisers = np.minimum(minimisers[:-step], minimisers[step:])
            covered += step
        first_starts = np.flatnonzero(changes(minimisers))
        anchors = start + (minimisers[first_starts] & position_mask).astype(np.int64)
        rows = np.searchsorted(self._offsets[:-1], anchors, side="right") - 1
        last_starts = start + np.append(first_starts[1:], count) - 1
        last_starts = np.minimum(last_starts, self._offsets[rows + 1] - self.width)
        first_starts = np.maximum(start + first_starts, self._offsets[rows])

        in_bounds = first_starts <= last_starts
        suffixes = np.zeros(in_bounds.sum(), _SUFFIX_DTYPE)
        suffixes["position"], suffixes["row"] = anchors[in_bounds], rows[in_bounds]
        suffixes["near"], suffixes["far"] = (anchors - last_starts)[in_bounds], (
            anchors - first_starts
        )[in_bounds]
        suffixes["hash"] = self.hashes(anchors[in_bounds], self.half)
        return suffixes


@dataclass(frozen=True)
class _SuffixSort:
    """Executor-side logic for the four deduplication steps."""

    width: int
    crowd: int
    census: SharedHashCounter
    runs: ShuffleChannel
    spans: ShuffleChannel

    def anchor_hashes(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        suffixes = _BlockWindows(block, self.width).anchored_suffixes()
        return suffixes["hash"], suffixes["row"]

    def sorted_runs(self, block: Block, messages: pa.Table) -> pa.Table:
        windows = _BlockWindows(block, self.width)
        suffixes = windows.anchored_suffixes()
        counts = self.census.counts(messages, suffixes["hash"])
        suffixes["crowded"] = counts > self.crowd
        return pa.concat_tables(
            [EMPTY_MESSAGES, *self._runs(block, windows, suffixes[counts > 0])]
        )

    def _runs(
        self, block: Block, windows: _BlockWindows, candidates: np.ndarray
    ) -> Iterator[pa.Table]:
        """Sort suffixes into runs by shard and content, keeping only the earliest of identical ones."""
        batch_size = _RUN_BYTES // self.width
        for start in range(0, len(candidates), batch_size):
            suffixes = candidates[start : start + batch_size]
            strings, left_contexts = windows.contents(suffixes)
            shards = self.runs.shard_of(suffixes["hash"])
            extents = [_to_big_endian(suffixes[name]) for name in ("near", "far")]
            sort_keys = np.hstack(
                [_to_big_endian(shards), strings, left_contexts, *extents]
            )
            order = sort_order(sort_keys)
            is_first = common_prefix_lengths(sort_keys[order]) < sort_keys.shape[1]
            unique_idx = order[is_first]

            doc_ids = block.ids[suffixes["row"]]
            duplicate_idx = order[~is_first]
            canonical_idx = unique_idx[np.cumsum(is_first) - 1][~is_first]
            origins = (suffixes["position"] - suffixes["far"])[canonical_idx]
            origins[doc_ids[duplicate_idx] > doc_ids[canonical_idx]] = _CERTAIN
            yield self._notes(
                block,
                suffixes[np.sort(duplicate_idx)],
                origins[np.argsort(duplicate_idx)],
            )

            is_hot_key = suffixes["crowded"][unique_idx]
            shuffle_idx = unique_idx[~is_hot_key]
            is_run_start = changes(shards[shuffle_idx])
            prefix_lengths, tails = front_encode(strings[shuffle_idx], is_run_start)
            yield self.runs.pack(
                block.number,
                shards[shuffle_idx],
                origin=np.full(len(shuffle_idx), _CERTAIN),
                opens_run=is_run_start,
                shared=prefix_lengths,
                tail=tails,
                lead=binary_array(
                    left_contexts[shuffle_idx].tobytes(),
                    np.full(len(shuffle_idx), windows.reach),
                ),
                doc_id=doc_ids[shuffle_idx],
                **{
                    name: suffixes[name][shuffle_idx]
                    for name in ("position", "near", "far")
                },
            )
            expanded = windows.one_per_window(suffixes[np.sort(unique_idx[is_hot_key])])
            yield from self._runs(block, windows, expanded)

    def _notes(
        self, block: Block, suffixes: np.ndarray, origins: np.ndarray
    ) -> pa.Table:
        """Build self-addressed messages for locally deduplicated suffixes, omitting their content.

        Each is a confirmed duplicate if its canonical suffix comes from an earlier document.
        Otherwise it inherits the duplicate status of that suffix.
        """
        count = len(suffixes)
        columns = {
            field.name: pa.nulls(count, field.type) for field in self.runs.schema
        }
        del columns["sender"], columns["receiver"]
        columns |= {name: suffixes[name].copy() for name in ("position", "near", "far")}
        columns["origin"] = origins
        return self.runs.pack(block.number, np.full(count, block.number), **columns)

    def repeats(self, shard: int, messages: pa.Table) -> pa.Table:
        """Merge a shard's runs and report duplicate windows to their source blocks."""
        records = self.runs.unpack(messages)
        near, far = (records[name].to_numpy().copy() for name in ("near", "far"))
        run_rows = np.flatnonzero(records["tail"].is_valid().to_numpy())
        if len(run_rows):
            near[run_rows], far[run_rows] = self._repeated_windows(
                records.take(run_rows)
            )
        has_duplicates = near <= far
        return self.spans.pack(
            shard,
            records["sender"].to_numpy()[has_duplicates],
            start=(records["position"].to_numpy() - far)[has_duplicates],
            windows=(far - near + 1)[has_duplicates],
            origin=records["origin"].to_numpy()[has_duplicates],
        )

    def _repeated_windows(self, runs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return how many bytes before each suffix its last and first duplicate windows start.

        Windows that start n bytes before their anchors are equal if their suffixes are in the same
        LCP interval of depth `width - n` and the preceding n bytes match. All windows of a suffix
        overlap at its anchor, so the duplicates form one contiguous span.
        """
        order, suffix_lcps = merge_runs(
            pc.indices_nonzero(runs["opens_run"]).to_pylist(),
            runs["shared"].to_numpy().tolist(),
            runs["tail"].to_numpy().tolist(),
        )
        count = len(order)
        left_contexts = np.frombuffer(
            Texts.of(runs["lead"].combine_chunks()).data, np.uint8
        )
        left_contexts = left_contexts.reshape(count, -1)[order]
        context_order = sort_order(left_contexts)
        context_lcps = common_prefix_lengths(left_contexts[context_order])
        context_ranks = np.argsort(context_order)
        doc_ids, near, far = (
            runs[name].to_numpy()[order] for name in ("doc_id", "near", "far")
        )

        min_offsets = np.full(count, self.width)
        max_offsets = np.full(count, -1)
        for offset in range(near.min(), far.max() + 1):
            candidates = np.flatnonzero((near <= offset) & (offset <= far))
            interval_ids = np.cumsum(suffix_lcps < self.width - offset)[candidates]
            window_keys = (
                interval_ids << 32
                | np.cumsum(context_lcps < offset)[context_ranks[candidates]]
            )
            key_order = np.argsort(window_keys, kind="stable")
            candidates = candidates[key_order]
            is_first = changes(window_keys[key_order])
            min_doc_ids = np.minimum.reduceat(
                doc_ids[candidates], np.flatnonzero(is_first)
            )
            duplicate_idx = order[
                candidates[doc_ids[candidates] > min_doc_ids[np.cumsum(is_first) - 1]]
            ]
            min_offsets[duplicate_idx] = np.minimum(min_offsets[duplicate_idx], offset)
            max_offsets[duplicate_idx] = offset
        return min_offsets, max_offsets

    def cut(
        self, block: Block, messages: pa.Table
    ) -> tuple[np.ndarray, pa.Array, pa.Array]:
        texts = Texts.of(block.rows["text"])
        is_duplicate = _duplicate_window_mask(
            self.spans.unpack(messages), len(texts.data)
        )
        edges = np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
        starts = edges[::2]
        ends = edges[1::2] - 1 + self.width
        rows = np.searchsorted(texts.offsets, starts, side="right") - 1
        is_span_start = changes(rows)
        is_span_start[1:] |= starts[1:] > ends[:-1]
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]
        rows = rows[is_span_start]

        doc_offsets = texts.offsets[rows]
        sizes = np.diff(texts.offsets)
        removed_spans = pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(len(sizes) + 1)),
            pa.StructArray.from_arrays(
                [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
            ),
        )
        kept_ranges = zip([0, *ends.tolist()], [*starts.tolist(), len(texts.data)])
        kept_bytes = b"".join(texts.data[start:end] for start, end in kept_ranges)
        removed_sizes = np.bincount(rows, ends - starts, len(sizes)).astype(np.int64)
        return sizes, removed_spans, binary_array(kept_bytes, sizes - removed_sizes)


def _duplicate_window_mask(spans: pa.Table, size: int) -> np.ndarray:
    """Return a mask of the byte positions in a block where a duplicate window starts."""
    starts, counts, origins = (
        spans[name].to_numpy() for name in ("start", "windows", "origin")
    )
    is_confirmed = origins == _CERTAIN
    mask = np.zeros(size, bool)
    mask[concat_ranges(starts[is_confirmed], counts[is_confirmed])] = True
    duplicate_idx, canonical_idx = (
        concat_ranges(pos[~is_confirmed], counts[~is_confirmed])
        for pos in (starts, origins)
    )
    # Propagate twice: a canonical hot-key suffix may have windows that reference other windows.
    for _ in range(2):
        mask[duplicate_idx] = mask[canonical_idx]
    return mask


def _to_big_endian(values: np.ndarray) -> np.ndarray:
    """Encode non-negative integers as byte rows whose lexicographic order matches numeric order."""
    swapped = values.astype(values.dtype.newbyteorder(">"))
    return swapped.view(np.uint8).reshape(len(values), values.itemsize)
